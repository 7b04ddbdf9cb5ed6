SELECT row_id, fund_id, year, spend_total, coalesce(list_sum(parts), 0) AS sum_of_parts,
    (12 - list_count(parts))::INT AS n_parts_missing, spend_total - sum_of_parts AS difference
FROM (SELECT *, [*COLUMNS(lambda name: starts_with(name, 'spend_') AND name <> 'spend_total')] AS parts FROM all_rows)
WHERE abs(difference) > 1
