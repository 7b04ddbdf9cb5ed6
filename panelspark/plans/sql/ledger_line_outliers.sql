WITH quartiles AS (
    SELECT fund_id, category, quantile_cont(amount::DECIMAL(30, 4), 0.25) AS q1,
        quantile_cont(amount::DECIMAL(30, 4), 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM lines
    GROUP BY fund_id, category
    HAVING count(*) >= 8
)
SELECT fund_id, category, year, amount, low::DOUBLE AS low, high::DOUBLE AS high
FROM lines JOIN quartiles USING (fund_id, category)
WHERE amount < quartiles.low OR amount > quartiles.high
