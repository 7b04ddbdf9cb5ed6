SELECT strftime(received_at, '%Y-%m') AS arrival_month, count(*) AS n_lines,
    count(*) - count(year) AS n_no_year, count(*) - count(amount) AS n_no_amount,
    count(*) FILTER (year(received_at) > year + 1) AS n_late,
    count(*) - count(DISTINCT (fund_id, year, month, category, amount, received_at, note)) AS n_repeats
FROM ledger_lines
GROUP BY arrival_month
