SELECT fund_id, n, sum(spend_total)::DECIMAL(28, 2) AS spend_total, cagr, mean_growth
FROM series_figures JOIN fund_totals USING (fund_id)
WHERE kind = 'selected' AND (year BETWEEN 2005 AND 2019 OR year BETWEEN 2022 AND 2025)
GROUP BY ALL
