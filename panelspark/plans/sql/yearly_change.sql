WITH filled AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY fund_id, measure ORDER BY year, row_id) AS known
    FROM measure_values
    WHERE measure IN ('spend_total', 'insured', 'employed', 'pensioners_fund')
)
SELECT row_id, measure, fund_id, year, value,
    known / nullif(lag(known) OVER (PARTITION BY fund_id, measure ORDER BY year, row_id), 0) - 1 AS change
FROM filled
