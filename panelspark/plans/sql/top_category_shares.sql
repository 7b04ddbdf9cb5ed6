WITH latest AS (
    SELECT *, amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY fund_id, year), 0)::DOUBLE AS share
    FROM category_totals
    QUALIFY year = max(year) OVER (PARTITION BY fund_id)
)
SELECT fund_id, (row_number() OVER (PARTITION BY fund_id ORDER BY share DESC, category))::INT AS rank,
    year, category, amount, share
FROM latest
QUALIFY rank <= 10
