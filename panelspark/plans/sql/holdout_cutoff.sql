WITH cutoffs AS (
    SELECT fund_id, list(year ORDER BY year DESC)[3] AS cutoff_year FROM fund_totals GROUP BY fund_id HAVING count(*) > 5
)
SELECT fund_id, year, spend_total, cutoff_year,
    CASE WHEN year < cutoff_year THEN 'train' WHEN year >= cutoff_year THEN 'test' ELSE 'too_short' END AS split
FROM fund_totals LEFT JOIN cutoffs USING (fund_id)
