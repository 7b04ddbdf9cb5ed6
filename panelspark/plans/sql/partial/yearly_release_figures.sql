-- The result of publish_yearly_releases without the text of its reports.
WITH release_years AS (
    SELECT 2023 AS release_year UNION SELECT year(received_at)::INT FROM lines WHERE year(received_at) > 2023
),
released AS (
    SELECT release_year, fund_id, year, sum(amount)::DECIMAL(28, 2) AS total,
        total - lag(total) OVER (PARTITION BY fund_id, year ORDER BY release_year) AS change
    FROM lines JOIN release_years ON year(received_at) <= release_year
    GROUP BY release_year, fund_id, year
),
series AS (
    SELECT release_year, fund_id, count(*) AS n_years, sum(total)::DECIMAL(28, 2) AS spend_total,
        count(*) - count(change) AS n_new, count(*) FILTER (change <> 0) AS n_revised,
        coalesce(sum(change), 0)::DECIMAL(28, 2) AS revision, list(total ORDER BY year) AS exact,
        quantile_cont(total::DECIMAL(30, 4), 0.25) AS q1, quantile_cont(total::DECIMAL(30, 4), 0.75) AS q3,
        exact::DOUBLE[] AS v
    FROM released
    GROUP BY release_year, fund_id
)
SELECT release_year, fund_id, n_years, spend_total, n_new, n_revised, revision,
    len([x FOR x IN exact IF n_years >= 8 AND x NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)]) AS outlier_count,
    n_years >= 8 AND (
        abs((list_avg(v[-3:]) - list_avg(v[:-4])) / (list_avg(v[:-4]) + 1e-9)) > 0.2
        OR abs((list_var_samp(v[-3:]) - list_var_samp(v[:-4])) / (list_var_samp(v[:-4]) + 1e-9)) > 0.5
    ) AS drift,
    release_year = (SELECT max(release_year) FROM release_years) AS is_current
FROM series
