WITH extent AS (
    SELECT fund_id, count(*) AS n_rows, count(DISTINCT year) AS n_years, min(year) AS first_year,
        max(year) AS reference_year, first(row_id ORDER BY year DESC, row_id) AS row_id
    FROM dated_rows
    GROUP BY fund_id
),
largest AS (
    SELECT row_id, measure AS top_category, coalesce(value, 0) / spend_total AS top_share
    FROM measure_values JOIN dated_rows USING (row_id)
    WHERE starts_with(measure, 'spend_') AND measure <> 'spend_total' AND spend_total <> 0
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY top_share DESC, measure) = 1
)
SELECT extent.* EXCLUDE (row_id), cagr, mean_growth, top_category, top_share
FROM extent
LEFT JOIN (SELECT * FROM series_figures WHERE kind = 'dataset') USING (fund_id)
LEFT JOIN largest USING (row_id)
