WITH spans AS (
    SELECT fund_id, measure, list(value) AS v,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo, max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM main_values
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT fund_id, measure, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 10 AS bin_start,
    lo + bin * (hi - lo) / 10 AS bin_end,
    len([x FOR x IN v IF least(1 + floor(10 * (x - lo) / (hi - lo)), 10) = bin]) AS n
FROM (SELECT *, unnest(range(1, 11)) AS bin FROM spans)
