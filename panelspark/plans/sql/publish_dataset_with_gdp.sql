WITH usual AS (
    SELECT fund_id, year, count(*) AS n_categories, sum(amount) AS amount
    FROM category_totals
    WHERE category IN ('sdo', 'maternidade', 'cms', 'estomatologia', 'fisioterapia', 'exames_clinicos', 'amed',
                       'protese', 'sdu', 'transporte', 'externo', 'outra_despesa')
    GROUP BY ALL
)
SELECT row_id, fund_id, year, country, insured, coalesce(n_categories, 0)::INT AS n_categories,
    coalesce(amount, 0)::DECIMAL(28, 2) AS spend_total, gdp_usd
FROM coverage
LEFT JOIN usual USING (fund_id, year)
LEFT JOIN funds USING (fund_id)
LEFT JOIN gdp USING (country, year)
WHERE year IS NOT NULL
