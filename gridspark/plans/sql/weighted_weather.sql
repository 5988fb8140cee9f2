WITH st AS (SELECT site_id, entity_code, station_weight AS wt FROM grid_sites WHERE entity_code IS NOT NULL AND station_weight IS NOT NULL),
w AS (
  SELECT site_id, ts, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS t,
    CASE WHEN isnan(relative_humidity) THEN NULL ELSE relative_humidity END AS rh,
    CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS v
  FROM {weather_hours}
)
SELECT entity_code, ts, sum(wt * coalesce(t, 0)) AS temperature_2m, sum(wt * coalesce(rh, 0)) AS relative_humidity,
  sum(wt * coalesce(v, 0)) AS wind_speed_10m, sum(wt) AS weight_sum,
  sum(wt * coalesce(t, 0)) / sum(CASE WHEN t IS NOT NULL THEN wt END) AS normalized_temperature
FROM w JOIN st USING (site_id) GROUP BY 1, 2
