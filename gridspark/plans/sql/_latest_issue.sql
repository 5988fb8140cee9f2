SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, model, target_ts ORDER BY issued_at DESC, forecast_id DESC) AS rn
  FROM submitted_forecasts
) WHERE rn = 1
