SELECT coverage.* EXCLUDE (received_at), spend_total FROM coverage JOIN fund_totals USING (fund_id, year)
