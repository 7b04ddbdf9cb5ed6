WITH so_far AS (
    SELECT fund_id, year, list(spend_total::DOUBLE) OVER (PARTITION BY fund_id ORDER BY year) AS v FROM fund_totals
),
checks AS (
    SELECT fund_id, year,
        (list_avg(v[-3:]) - list_avg(v[:-4])) / (list_avg(v[:-4]) + 1e-9) AS mean_change,
        (list_var_samp(v[-3:]) - list_var_samp(v[:-4])) / (list_var_samp(v[:-4]) + 1e-9) AS var_change,
        abs(mean_change) > 0.2 OR abs(var_change) > 0.5 AS drift
    FROM so_far
    WHERE len(v) >= 8
)
SELECT * EXCLUDE (spell), (count(*) FILTER (drift) OVER (PARTITION BY fund_id, spell ORDER BY year))::INT AS streak
FROM (SELECT *, count(*) FILTER (NOT drift) OVER (PARTITION BY fund_id ORDER BY year) AS spell FROM checks)
