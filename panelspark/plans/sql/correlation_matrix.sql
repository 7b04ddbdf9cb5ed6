SELECT fund_id, a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS n,
    CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1
        THEN corr(a.value, b.value)
    END AS correlation
FROM main_values AS a JOIN main_values AS b USING (fund_id, row_id)
GROUP BY ALL
