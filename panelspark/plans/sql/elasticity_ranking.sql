WITH changes AS (
    SELECT fund_id, measure, value / nullif(lag(value) OVER series, 0) - 1 AS x,
        spend_total / nullif(lag(spend_total) OVER series, 0) - 1 AS y
    FROM measure_values JOIN dated_rows USING (row_id, fund_id, year)
    WHERE measure <> 'spend_total' AND value IS NOT NULL AND spend_total IS NOT NULL
    WINDOW series AS (PARTITION BY fund_id, measure ORDER BY year, row_id)
),
correlations AS (
    SELECT fund_id, measure, count(*) AS n, corr(x, y) AS correlation
    FROM changes
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
    HAVING n >= 3 AND min(x) < max(x) AND min(y) < max(y)
)
SELECT fund_id,
    (row_number() OVER (PARTITION BY fund_id ORDER BY round(abs(correlation), 9) DESC, measure))::INT AS rank,
    measure, n, correlation
FROM correlations
QUALIFY rank <= 5
