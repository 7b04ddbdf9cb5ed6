SELECT fund_id, name AS category, n, first_year, last_year, cagr, mean_growth FROM series_figures
WHERE kind = 'category'
