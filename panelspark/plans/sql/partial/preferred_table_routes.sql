-- The result of consolidate_reporting_routes for the funds that have sent no file, which SQL could not open.
WITH candidates AS (
    SELECT 1 AS preference, 'dataset' AS route, * FROM dated_rows
    UNION ALL BY NAME
    SELECT 2 AS preference, 'ledger' AS route, * REPLACE (spend_total::DOUBLE AS spend_total)
    FROM coverage JOIN fund_totals USING (fund_id, year)
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY fund_id, year) AS n_candidates FROM candidates
    QUALIFY row_number() OVER (PARTITION BY fund_id, year ORDER BY preference, received_at DESC, row_id DESC) = 1
)
SELECT fund_id, year, route, row_id AS source_id, n_candidates, country,
    insured::DOUBLE AS insured, employed::DOUBLE AS employed, pensioners_fund::DOUBLE AS pensioners_fund,
    spend_total, gdp_usd
FROM winners
LEFT JOIN funds USING (fund_id)
LEFT JOIN gdp USING (country, year)
WHERE fund_id NOT IN (SELECT fund_id FROM dataset_files UNION SELECT fund_id FROM workbooks)
