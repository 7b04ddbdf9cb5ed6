SELECT fund_id, (row_number() OVER (PARTITION BY fund_id ORDER BY year, row_id))::INT AS position,
    row_id, year, insured, beneficiaries, spend_total
FROM dated_rows
QUALIFY position <= 30
