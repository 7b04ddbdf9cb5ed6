WITH filled AS (
    UNPIVOT (SELECT fund_id, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (row_id, fund_id))) FROM all_rows GROUP BY fund_id)
    ON COLUMNS(* EXCLUDE (fund_id, n_rows)) INTO NAME column_name VALUE n_filled
)
SELECT fund_id, column_name, n_rows - n_filled AS n_missing, 100 * n_missing / n_rows AS missing_pct,
    (row_number() OVER (PARTITION BY fund_id ORDER BY n_filled, column_name))::INT AS rank
FROM filled
