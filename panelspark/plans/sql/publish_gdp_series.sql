SELECT country, year, gdp_usd, response_id FROM gdp
