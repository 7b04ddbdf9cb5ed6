WITH features AS (
    SELECT row_id, fund_id, year, split, 'z_' || measure AS name, value
    FROM model_rows JOIN measure_values USING (row_id, fund_id, year)
),
learnt AS (
    SELECT fund_id, name, if(min(value) = max(value), min(value), avg(value)) AS mean,
        if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM features
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT *
FROM (SELECT row_id, fund_id, year, split, name, (value - mean) / deviation AS z FROM features JOIN learnt USING (fund_id, name))
PIVOT (first(z) FOR name IN ('z_population', 'z_gdp_growth', 'z_inflation', 'z_insured'))
