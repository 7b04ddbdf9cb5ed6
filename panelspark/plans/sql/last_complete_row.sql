SELECT fund_id, latest.row_id AS last_row_id, latest.year AS last_year, latest.spend_total AS last_total,
    complete.row_id AS complete_row_id, complete.year AS complete_year, complete.spend_total AS complete_total
FROM dated_rows AS latest LEFT JOIN last_complete_rows AS complete USING (fund_id)
QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY latest.year DESC, latest.row_id DESC) = 1
