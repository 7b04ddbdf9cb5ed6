WITH figures AS (SELECT *, last_year - first_year + 1 - n AS gaps FROM series_figures WHERE kind = 'fund')
SELECT fund_id, 'missing_years' AS alert, gaps::DOUBLE AS value FROM figures WHERE gaps > 0
UNION ALL
SELECT fund_id, 'outliers', outlier_count FROM figures WHERE outlier_count > 0
UNION ALL
SELECT fund_id, 'mean_drift', mean_change FROM figures WHERE abs(mean_change) > 0.2
UNION ALL
SELECT fund_id, 'variance_drift', var_change FROM figures WHERE abs(var_change) > 0.5
