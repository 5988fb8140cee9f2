WITH s AS (SELECT * FROM {forecast_summary} WHERE peak_ts IS NOT NULL),
a AS (SELECT max(issued_at) AS as_of FROM submitted_forecasts),
h AS (SELECT s.*, (epoch_us(peak_ts) - epoch_us(a.as_of)) / 3600000000.0 AS hours_to_peak FROM s, a)
SELECT series_id, model, peak_ts, peak_mw, hours_to_peak, round_even(hours_to_peak, 1) AS hours_display,
  CASE WHEN hours_to_peak < 2 THEN 'Critical' WHEN hours_to_peak < 6 THEN 'Warning' ELSE 'Info' END AS level
FROM h
