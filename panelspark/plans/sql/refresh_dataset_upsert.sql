WITH batches AS (
    SELECT fund_id, year, greatest(year(max(received_at)), 2023)::INT AS last_batch
    FROM (SELECT fund_id, year, received_at FROM lines UNION ALL SELECT fund_id, year, received_at FROM coverage)
    GROUP BY ALL
)
SELECT fund_id, year, spend_total, n_lines, row_id, insured, employed, pensioners_fund, last_batch
FROM fund_totals JOIN latest_coverage USING (fund_id, year) JOIN batches USING (fund_id, year)
