SELECT response_id, n_copies, status,
    if(status = 'ok', count(year), NULL)::INT AS n_observations,
    if(status = 'ok', count(year) - count(value), NULL)::INT AS n_null_values,
    if(
        status = 'ok',
        greatest(end_year - start_year + 1, 0)
            - count(DISTINCT year) FILTER (value IS NOT NULL AND year BETWEEN start_year AND end_year),
        NULL
    )::INT AS years_lacking
FROM responses LEFT JOIN observations USING (response_id)
GROUP BY response_id, n_copies, status, start_year, end_year
