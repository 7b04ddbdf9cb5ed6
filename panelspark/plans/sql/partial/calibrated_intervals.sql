-- The result of calibrated_forecast_intervals, given a view of the model's scaled_forecasts.
WITH scored AS (
    SELECT fund_id, kind, step, year, actual, forecast, scale, abs(actual - forecast) / scale AS score
    FROM scaled_forecasts
),
pooled AS (
    SELECT own.*, count(other.score) AS n_scores, list(other.score ORDER BY other.score) AS others
    FROM scored AS own
    LEFT JOIN scored AS other ON other.step = own.step AND other.fund_id <> own.fund_id AND other.score IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (others), others[ceil(19 * (n_scores + 1) / 20)::BIGINT] AS factor,
    forecast - factor * scale AS lower, forecast + factor * scale AS upper, actual BETWEEN lower AND upper AS covered
FROM pooled
