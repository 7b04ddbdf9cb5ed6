SELECT fund_id, year, spend_total, n_lines FROM fund_totals
