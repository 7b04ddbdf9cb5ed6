SELECT country, indicator, year, value, response_id FROM latest_observations
