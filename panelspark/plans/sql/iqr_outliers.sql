WITH quartiles AS (
    SELECT fund_id, category, count(*) AS n, quantile_cont(amount::DECIMAL(30, 4), 0.25) AS q1,
        quantile_cont(amount::DECIMAL(30, 4), 0.75) AS q3,
        if(n >= 8, q1 - 1.5 * (q3 - q1), NULL) AS low, if(n >= 8, q3 + 1.5 * (q3 - q1), NULL) AS high
    FROM category_totals
    GROUP BY fund_id, category
)
SELECT fund_id, category, n, low::DOUBLE AS low, high::DOUBLE AS high,
    count(*) FILTER (amount < quartiles.low OR amount > quartiles.high) AS outlier_count,
    coalesce(list(year ORDER BY year) FILTER (amount < quartiles.low OR amount > quartiles.high), []) AS outlier_years
FROM quartiles JOIN category_totals USING (fund_id, category)
GROUP BY ALL
