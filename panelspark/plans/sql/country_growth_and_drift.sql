SELECT name AS country, n, cagr, mean_growth, mean_change, var_change, drift FROM series_figures
WHERE kind = 'country'
