SELECT fund_id, year,
    CASE WHEN row_id IS NULL THEN 'no_drivers' WHEN spend_total IS NULL THEN 'no_spending' ELSE 'joined' END AS state,
    spend_total, row_id, insured, beneficiaries
FROM fund_totals FULL JOIN latest_coverage USING (fund_id, year)
