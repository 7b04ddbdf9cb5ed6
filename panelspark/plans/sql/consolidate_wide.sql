WITH wide AS (
    PIVOT (SELECT fund_id, year, 'spend_' || category AS name, amount FROM category_totals)
    ON name IN ('spend_sdo', 'spend_maternidade', 'spend_cms', 'spend_estomatologia', 'spend_fisioterapia',
                'spend_exames_clinicos', 'spend_amed', 'spend_protese', 'spend_sdu', 'spend_transporte',
                'spend_externo', 'spend_outra_despesa')
    USING first(amount)
)
SELECT * EXCLUDE (received_at), coalesce(list_sum([*COLUMNS('^spend_')]), 0)::DECIMAL(28, 2) AS spend_total
FROM coverage LEFT JOIN wide USING (fund_id, year)
