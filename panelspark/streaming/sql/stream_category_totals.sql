SELECT fund_id, year, category, amount, n_lines FROM category_totals
