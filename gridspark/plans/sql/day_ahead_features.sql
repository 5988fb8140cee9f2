WITH d AS (SELECT series_id AS site_id, ts, demand_mw, is_filled FROM {demand_ingest} WHERE series_id IN (SELECT site_id FROM grid_sites)),
r AS (
  SELECT site_id, ts, 'train' AS row_use, demand_mw, is_filled FROM d
  UNION ALL
  SELECT site_id, e + k * INTERVAL 1 HOUR, 'score', NULL, NULL FROM (SELECT site_id, max(ts) AS e FROM d GROUP BY 1), range(1, 25) t(k)
), w AS (
  SELECT r.site_id, r.ts, f.temperature, f.humidity, f.wind_speed
  FROM r JOIN {weather_forecast_ingest} f ON f.site_id = r.site_id AND f.date = CAST(r.ts AS DATE)
  JOIN landed_payloads p ON p.payload_id = f.payload_id AND p.fetched_at <= r.ts - INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY r.site_id, r.ts ORDER BY p.fetched_at DESC, f.payload_id DESC, f.day_index) = 1
)
SELECT r.site_id, r.ts, r.row_use, r.demand_mw, r.is_filled, l24.demand_mw AS demand_lag_24h, l48.demand_mw AS demand_lag_48h,
  l168.demand_mw AS demand_lag_168h,
  CASE WHEN first.ts <= r.ts - INTERVAL 47 HOUR THEN avg(r.demand_mw) OVER (day_ RANGE BETWEEN INTERVAL 47 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING) END AS demand_mean_24h,
  CASE WHEN first.ts <= r.ts - INTERVAL 191 HOUR THEN avg(r.demand_mw) OVER (day_ RANGE BETWEEN INTERVAL 191 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING) END AS demand_mean_168h,
  hour(r.ts) AS hour, isodow(r.ts) - 1 AS day_of_week, month(r.ts) AS month, (isodow(r.ts) >= 6)::INT AS is_weekend,
  (hour(r.ts) BETWEEN 7 AND 9 OR hour(r.ts) BETWEEN 17 AND 21)::INT AS is_peak_hour,
  (strftime(r.ts, '%m-%d') IN ('01-01', '01-14', '01-26', '03-08', '04-02', '04-10', '04-14', '05-01', '08-15', '08-19',
                               '09-17', '10-02', '10-20', '11-01', '12-25'))::INT AS is_holiday,
  (month(r.ts) IN (10, 11, 12, 1))::INT AS is_festival_season,
  CASE WHEN w.ts IS NULL THEN round_even(coalesce(s.base_temp, 25) + coalesce(s.temp_range, 10) * sin((month(r.ts) - 3) * pi() / 6), 1) ELSE w.temperature END AS temperature,
  CASE WHEN w.ts IS NULL THEN CAST(least(100, greatest(20, round_even(coalesce(s.base_humidity, 55) + CASE WHEN month(r.ts) BETWEEN 5 AND 8 THEN 20 ELSE 0 END, 0))) AS INTEGER) ELSE w.humidity END AS humidity,
  CASE WHEN w.ts IS NULL THEN round_even(coalesce(s.base_wind, 10), 1) ELSE w.wind_speed END AS wind_speed
FROM r JOIN grid_sites s ON s.site_id = r.site_id
JOIN (SELECT site_id, min(ts) AS ts FROM d GROUP BY 1) first ON first.site_id = r.site_id
LEFT JOIN d l24 ON l24.site_id = r.site_id AND l24.ts = r.ts - INTERVAL 24 HOUR
LEFT JOIN d l48 ON l48.site_id = r.site_id AND l48.ts = r.ts - INTERVAL 48 HOUR
LEFT JOIN d l168 ON l168.site_id = r.site_id AND l168.ts = r.ts - INTERVAL 168 HOUR
LEFT JOIN w ON w.site_id = r.site_id AND w.ts = r.ts
WINDOW day_ AS (PARTITION BY r.site_id ORDER BY r.ts)
