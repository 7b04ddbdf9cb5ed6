SELECT row_id, fund_id, year, split FROM model_rows
