WITH changes AS (
    SELECT fund_id, indicator, value / nullif(lag(value) OVER series, 0) - 1 AS x,
        spend_total::DOUBLE / nullif(lag(spend_total) OVER series, 0)::DOUBLE - 1 AS y
    FROM fund_totals JOIN funds USING (fund_id) JOIN latest_observations USING (country, year)
    WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY fund_id, indicator ORDER BY year)
),
correlations AS (
    SELECT fund_id, indicator, count(*) AS n, corr(x, y) AS correlation
    FROM changes
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
    HAVING n >= 3 AND min(x) < max(x) AND min(y) < max(y)
)
SELECT fund_id,
    (row_number() OVER (PARTITION BY fund_id ORDER BY round(abs(correlation), 9) DESC, indicator))::INT AS rank,
    indicator, n, correlation
FROM correlations
QUALIFY rank <= 5
