SELECT series_id, model, coalesce(accuracy, 0) AS accuracy_used, 85.0 AS threshold, coalesce(accuracy, 0) >= 85 AS passed
FROM (SELECT * FROM {forecast_metrics})
