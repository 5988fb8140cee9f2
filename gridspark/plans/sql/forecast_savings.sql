WITH f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, model, target_ts ORDER BY issued_at DESC, forecast_id DESC) AS rn
    FROM submitted_forecasts WHERE predicted_mw IS NOT NULL
  ) WHERE rn = 1
), j AS (
  SELECT f.series_id, f.model, f.target_ts, f.predicted_mw, d.demand_mw AS actual_mw
  FROM f LEFT JOIN (SELECT * FROM {demand_ingest} WHERE NOT is_filled) d ON d.series_id = f.series_id AND d.ts = f.target_ts
)
SELECT *, predicted_mw * 8.5 AS cost,
  CASE WHEN actual_mw IS NULL THEN 0.15 * predicted_mw * 8.5 ELSE 0.15 * 8.5 * abs(predicted_mw - actual_mw) END AS savings
FROM j
