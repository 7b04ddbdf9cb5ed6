WITH reported AS (
    SELECT CASE WHEN isfinite(COLUMNS(* EXCLUDE (row_id, received_at))::DOUBLE)
        THEN COLUMNS(* EXCLUDE (row_id, received_at)) END
    FROM coverage_rows
),
versions AS (SELECT *, count(*) AS sent FROM reported GROUP BY ALL),
years AS (SELECT fund_id, year, sum(sent) AS copies, count(*) AS versions FROM versions GROUP BY ALL)
SELECT fund_id, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_duplicates,
    coalesce(list(year ORDER BY year) FILTER (copies > 1 AND year IS NOT NULL), []) AS repeated_years,
    sum(copies - versions)::BIGINT AS n_resent, sum(versions - 1)::BIGINT AS n_revisions,
    coalesce(list(year ORDER BY year) FILTER (versions > 1 AND year IS NOT NULL), []) AS revised_years
FROM years
GROUP BY fund_id
