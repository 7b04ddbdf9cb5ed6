SELECT row_id, fund_id, year, (row_number() OVER (PARTITION BY fund_id ORDER BY year, row_id))::INT AS position,
    spend_total, insured::DOUBLE AS insured, employed, pensioners_fund::DOUBLE AS pensioners_fund
FROM dated_rows
WHERE COLUMNS(['spend_total', 'insured', 'employed', 'pensioners_fund']) IS NOT NULL
