WITH correlations AS (
    SELECT fund_id, measure, corr(value, spend_total) AS correlation
    FROM measure_values JOIN dated_rows USING (row_id, fund_id)
    WHERE measure <> 'spend_total' AND value IS NOT NULL AND spend_total IS NOT NULL
    GROUP BY ALL
    HAVING min(value) < max(value) AND min(spend_total) < max(spend_total) AND abs(correlation) > 0.3
),
strongest AS (
    SELECT *, (row_number() OVER (PARTITION BY fund_id ORDER BY round(abs(correlation), 9) DESC, measure))::INT AS rank
    FROM correlations
    QUALIFY rank <= 6
)
SELECT fund_id, rank, measure, correlation, correlation * 5 AS impact_pct
FROM strongest JOIN last_complete_rows USING (fund_id) JOIN measure_values USING (fund_id, row_id, measure)
WHERE value <> 0
