-- The result of spending_outlook, given a view of the model's step_forecasts for 20 steps.
WITH usable AS (
    SELECT * FROM dated_rows WHERE COLUMNS(['spend_total', 'insured', 'employed', 'pensioners_fund']) IS NOT NULL
),
horizons AS (
    SELECT fund_id, max(year) AS last_year FROM usable
    GROUP BY fund_id HAVING count(*) >= 8 AND 2030 - last_year::BIGINT BETWEEN 1 AND 20
),
outlook AS (
    SELECT fund_id, year, arg_max(spend_total, row_id) AS reported FROM usable GROUP BY ALL
    UNION ALL BY NAME
    SELECT fund_id, (last_year + step)::INT AS year, step::INT AS step, forecast, lower, upper
    FROM (SELECT *, unnest(generate_series(1, 2030 - last_year)) AS step FROM horizons)
    LEFT JOIN (SELECT * EXCLUDE (year) FROM step_forecasts) USING (fund_id, step)
),
located AS (
    SELECT fund_id, year, coalesce(country, 'unknown') AS country, reported, step, forecast, lower, upper
    FROM outlook LEFT JOIN funds USING (fund_id)
)
SELECT *, sum(coalesce(reported, forecast)) OVER alike AS country_total,
    count(coalesce(reported, forecast)) OVER alike AS country_funds
FROM located
WINDOW alike AS (PARTITION BY country, year)
