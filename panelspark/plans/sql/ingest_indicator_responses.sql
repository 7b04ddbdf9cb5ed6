SELECT response_id, position, country, indicator, year, value FROM observations
