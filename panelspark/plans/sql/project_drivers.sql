WITH filled AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY fund_id, measure ORDER BY year, row_id) AS known
    FROM measure_values
    WHERE measure IN ('insured', 'employed', 'pensioners_fund')
),
changes AS (
    SELECT *, known / nullif(lag(known) OVER (PARTITION BY fund_id, measure ORDER BY year, row_id), 0) - 1 AS change
    FROM filled
),
paths AS (
    SELECT fund_id, measure, max(year) AS last_year, coalesce(avg(change), 0) AS growth,
        last(value ORDER BY year, row_id) AS last_value
    FROM changes
    GROUP BY ALL
)
SELECT fund_id, measure AS driver, step, last_year + step AS year, growth,
    last_value * pow(1 + growth, step) AS projected
FROM (SELECT *, unnest(range(1, 7))::INT AS step FROM paths)
