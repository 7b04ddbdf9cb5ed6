SELECT fund_id, category, year, amount, n_lines FROM category_totals
QUALIFY year = max(year) OVER (PARTITION BY fund_id)
