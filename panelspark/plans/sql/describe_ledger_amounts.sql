SELECT category, count(*) AS n, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min_value,
    quantile_cont(amount::DOUBLE, 0.25) AS q1, quantile_cont(amount::DOUBLE, 0.5) AS median,
    quantile_cont(amount::DOUBLE, 0.75) AS q3, max(amount) AS max_value
FROM lines
GROUP BY category
