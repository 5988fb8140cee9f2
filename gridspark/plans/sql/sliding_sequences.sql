WITH a AS (
  SELECT site_id, ts, CASE WHEN isnan(demand_mw) THEN NULL ELSE demand_mw END AS d,
    CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS t,
    CASE WHEN isnan(relative_humidity) THEN NULL ELSE relative_humidity END AS rh,
    CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS v
  FROM {align_weather_demand}
), w AS (
  SELECT site_id, ts AS origin, row_number() OVER o AS k, count(*) OVER (PARTITION BY site_id) AS n,
    list(d) OVER p AS x_demand, list(t) OVER p AS x_temperature, list(rh) OVER p AS x_humidity, list(v) OVER p AS x_wind,
    list(d) OVER f AS y
  FROM a
  WINDOW o AS (PARTITION BY site_id ORDER BY ts),
         p AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 167 PRECEDING AND CURRENT ROW),
         f AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING)
)
SELECT site_id, origin, x_demand, x_temperature, x_humidity, x_wind, y FROM w
WHERE k >= 168 AND k <= n - 24
  AND len(list_filter(x_demand, lambda e: e IS NOT NULL)) = 168
  AND len(list_filter(x_temperature, lambda e: e IS NOT NULL)) = 168
  AND len(list_filter(x_humidity, lambda e: e IS NOT NULL)) = 168
  AND len(list_filter(x_wind, lambda e: e IS NOT NULL)) = 168
  AND len(list_filter(y, lambda e: e IS NOT NULL)) = 24
