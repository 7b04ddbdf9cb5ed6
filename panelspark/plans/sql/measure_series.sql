SELECT row_id, measure, fund_id, year,
    (row_number() OVER (PARTITION BY fund_id, measure ORDER BY year, row_id))::INT AS position, value
FROM measure_values
WHERE value IS NOT NULL AND (starts_with(measure, 'spend_') OR measure IN ('insured', 'beneficiaries'))
