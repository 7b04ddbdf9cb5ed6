WITH numbered AS (
    SELECT row_id, fund_id, year, (row_number() OVER (PARTITION BY fund_id ORDER BY year, row_id))::INT AS position,
        count(*) OVER (PARTITION BY fund_id) AS n
    FROM model_rows
)
SELECT row_id, fold, fund_id, year, position, if(position <= n - (4 - fold) * (n // 5), 'train', 'test') AS split
FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM numbered)
WHERE n >= 5 AND position <= n - (3 - fold) * (n // 5)
