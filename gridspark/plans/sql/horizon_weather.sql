WITH a AS (SELECT max(CAST(fetched_at AS DATE)) AS as_of FROM landed_payloads WHERE feed = 'weather_forecast'),
fc AS (SELECT * FROM {weather_forecast_ingest}),
pp AS (
  SELECT f.payload_id, f.site_id, count(*) AS n, any_value(l.fetched_at) AS fetched_at
  FROM fc f JOIN landed_payloads l USING (payload_id), a
  WHERE l.fetched_at < CAST(a.as_of + INTERVAL 1 DAY AS TIMESTAMP) GROUP BY 1, 2
), ch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM pp)
  WHERE rn = 1
), grid AS (
  SELECT g.site_id, CAST(k AS INTEGER) AS offset_days, CAST(a.as_of + INTERVAL (k) DAY AS DATE) AS date,
    coalesce(base_temp, 25) AS bt, coalesce(temp_range, 10) AS tr, coalesce(base_humidity, 55) AS bh, coalesce(base_wind, 10) AS bw
  FROM grid_sites g, a, range(1, 15) t(k)
), j AS (
  SELECT grid.*, ch.payload_id,
    CASE WHEN offset_days < 7 AND ch.payload_id IS NOT NULL THEN least(offset_days, ch.n - 1) END AS di
  FROM grid LEFT JOIN ch USING (site_id)
), s AS (
  SELECT j.*, round_even(bt + tr * sin((month(date) - 3) * pi() / 6), 1) AS s_t,
    CAST(least(100, greatest(20, round_even(bh + CASE WHEN month(date) BETWEEN 5 AND 8 THEN 20 ELSE 0 END, 0))) AS INTEGER) AS s_rh,
    round_even(bw, 1) AS s_v
  FROM j
)
SELECT s.site_id, s.date, s.offset_days,
  CASE WHEN di IS NOT NULL THEN fc.temperature ELSE s_t END AS temperature,
  CASE WHEN di IS NOT NULL THEN fc.humidity ELSE s_rh END AS humidity,
  CASE WHEN di IS NOT NULL THEN fc.wind_speed ELSE s_v END AS wind_speed,
  CASE WHEN di IS NOT NULL THEN fc.weather_condition
       ELSE CASE WHEN s_v > 30 THEN 'stormy' WHEN s_rh > 80 AND s_v > 15 THEN 'rainy' WHEN s_rh > 75 THEN 'cloudy'
                 WHEN s_v > 20 THEN 'windy' ELSE 'sunny' END END AS weather_condition,
  CASE WHEN di IS NOT NULL THEN 'forecast' ELSE 'seasonal' END AS source
FROM s LEFT JOIN fc ON fc.payload_id = s.payload_id AND fc.day_index = s.di
