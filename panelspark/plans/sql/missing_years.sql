SELECT fund_id, category, unnest(range(min(year), max(year)))::INT AS year FROM lines GROUP BY fund_id, category
EXCEPT
SELECT fund_id, category, year FROM lines
