SELECT fund_id, name AS category, n, mean_change, var_change, drift, if(n >= 8, 'ok', 'too_short') AS status
FROM series_figures
WHERE kind = 'category'
