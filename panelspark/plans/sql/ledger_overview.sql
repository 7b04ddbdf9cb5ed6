SELECT fund_id, count(*) AS n_lines,
    count(*) FILTER (year BETWEEN 2005 AND 2019 OR year BETWEEN 2022 AND 2025) AS n_selected,
    list(DISTINCT year ORDER BY year) AS years, count(DISTINCT year)::INT AS n_years,
    min(year) AS first_year, max(year) AS last_year,
    count(DISTINCT lower(trim(category, ' ')))::INT AS n_categories
FROM ledger_lines
WHERE year IS NOT NULL
GROUP BY fund_id
