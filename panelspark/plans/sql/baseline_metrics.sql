WITH series AS (
    SELECT fund_id, category, list(amount ORDER BY year) AS v FROM category_totals GROUP BY ALL HAVING count(*) > 5
),
errors AS (
    SELECT fund_id, category, v[-4] AS predicted, [(actual - v[-4])::DOUBLE FOR actual IN v[-3:]] AS e FROM series
)
SELECT fund_id, category, predicted, list_avg([abs(x) FOR x IN e]) AS mae, sqrt(list_avg([x * x FOR x IN e])) AS rmse,
    if(list_min(e) = list_max(e), (rmse = 0)::DOUBLE, 1 - rmse * rmse / list_var_pop(e)) AS r2
FROM errors
