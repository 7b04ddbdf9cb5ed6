-- Cleaned inputs and intermediate results that the other statements refer to.
WITH lines AS (
    SELECT * REPLACE (lower(trim(category, ' ')) AS category)
    FROM ledger_lines
    WHERE year IS NOT NULL AND amount IS NOT NULL
),
fund_totals AS (
    SELECT fund_id, year, sum(amount)::DECIMAL(28, 2) AS spend_total, count(*) AS n_lines FROM lines GROUP BY ALL
),
category_totals AS (
    SELECT fund_id, category, year, sum(amount)::DECIMAL(28, 2) AS amount, count(*) AS n_lines FROM lines GROUP BY ALL
),
coverage AS (
    SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END FROM coverage_rows
),
latest_coverage AS (
    SELECT * FROM coverage
    WHERE year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fund_id, year ORDER BY received_at DESC, row_id DESC) = 1
),
all_rows AS (
    SELECT CASE WHEN isfinite(COLUMNS(*)) THEN COLUMNS(*) END FROM fund_years
),
dated_rows AS (
    SELECT * FROM all_rows WHERE year IS NOT NULL
),
measure_values AS (
    SELECT *
    FROM (SELECT row_id, fund_id, year, COLUMNS(* EXCLUDE (row_id, fund_id, year))::DOUBLE FROM dated_rows)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (row_id, fund_id, year))))
),
main_values AS (
    SELECT * FROM measure_values
    WHERE measure IN ('labour_force', 'beneficiaries', 'gdp_nominal', 'inflation', 'pensioners_fund',
                      'pensioners_state', 'mean_wage', 'insured', 'spend_total')
),
last_complete_rows AS (
    SELECT * FROM dated_rows
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY year DESC, row_id DESC) = 1
),
model_rows AS (
    SELECT *, if(dense_rank() OVER (PARTITION BY fund_id ORDER BY year DESC) <= 3, 'test', 'train') AS split
    FROM dated_rows
    WHERE COLUMNS(['spend_total', 'population', 'gdp_growth', 'inflation', 'insured']) IS NOT NULL
),
-- Every kind of series in one shape, so that growth, fences and drift are each stated once.
series_values AS (
    SELECT 'fund' AS kind, fund_id, '' AS name, year, 0 AS row_id, spend_total::DOUBLE AS value FROM fund_totals
    UNION ALL
    SELECT 'selected', fund_id, '', year, 0, spend_total::DOUBLE FROM fund_totals
    WHERE year BETWEEN 2005 AND 2019 OR year BETWEEN 2022 AND 2025
    UNION ALL
    SELECT 'category', fund_id, category, year, 0, amount::DOUBLE FROM category_totals
    UNION ALL
    SELECT 'country', 0, coalesce(country, 'unknown'), year, 0, sum(amount)::DOUBLE
    FROM lines LEFT JOIN funds USING (fund_id) GROUP BY ALL
    UNION ALL
    SELECT 'dataset', fund_id, '', year, row_id, spend_total FROM dated_rows WHERE spend_total IS NOT NULL
),
series_figures AS (
    SELECT kind, fund_id, name, n, first_year, last_year,
        CASE WHEN n > 1 AND v[1] > 0 AND v[n] > 0 THEN pow(v[n] / v[1], 1 / (n - 1)) - 1 END AS cagr,
        list_avg([v[i] / nullif(v[i - 1], 0) - 1 FOR i IN range(2, n + 1)]) AS mean_growth,
        CASE WHEN n >= 8 THEN q1 - 1.5 * (q3 - q1) END AS low,
        CASE WHEN n >= 8 THEN q3 + 1.5 * (q3 - q1) END AS high,
        len([x FOR x IN v IF x < low OR x > high]) AS outlier_count,
        CASE WHEN n >= 8 THEN (list_avg(v[-3:]) - list_avg(v[:-4])) / (list_avg(v[:-4]) + 1e-9) END AS mean_change,
        CASE WHEN n >= 8
            THEN (list_var_samp(v[-3:]) - list_var_samp(v[:-4])) / (list_var_samp(v[:-4]) + 1e-9)
        END AS var_change,
        coalesce(abs(mean_change) > 0.2 OR abs(var_change) > 0.5, false) AS drift
    FROM (
        SELECT kind, fund_id, name, count(*) AS n, min(year) AS first_year, max(year) AS last_year,
            list(value ORDER BY year, row_id) AS v, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
        FROM series_values
        GROUP BY ALL
    )
),
responses AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN body IS NULL THEN 'not_json'
            WHEN coalesce(json_type(body, '$[1]'), 'ABSENT') NOT IN ('NULL', 'ARRAY')
                OR len([item FOR item IN items IF coalesce(json_type(item), 'NULL') <> 'OBJECT']) > 0 THEN 'bad_shape'
            WHEN len([item FOR item IN items IF NOT regexp_full_match((item ->> 'date'), '[0-9]{1,4}')]) > 0
                THEN 'bad_date'
            ELSE 'ok'
        END AS status
    FROM (
        SELECT *, TRY_CAST(payload AS JSON) AS body, json_extract(body, '$[1][*]') AS items
        FROM (SELECT *, count(*) AS n_copies FROM indicator_responses GROUP BY ALL)
    )
),
observations AS (
    SELECT response_id, position::INT AS position, country, indicator, fetched_at,
        TRY_CAST(item ->> 'date' AS INT) AS year,
        CASE WHEN json_type(item, 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (item ->> 'value')::DOUBLE END AS value
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM responses WHERE status = 'ok')
    WHERE (item ->> 'date') IS NOT NULL
),
latest_observations AS (
    SELECT country, indicator, year, value, response_id FROM observations
    QUALIFY row_number() OVER (
        PARTITION BY country, indicator, year ORDER BY fetched_at DESC, response_id DESC, position DESC
    ) = 1
),
gdp AS (
    SELECT country, year, value AS gdp_usd, response_id FROM latest_observations
    WHERE indicator = 'EC.GDP.CUR' AND year BETWEEN 2010 AND 2025
)
