WITH w AS (
  SELECT obs_id, hour(ts) AS h, coalesce(temperature_2m, 20) AS t, coalesce(relative_humidity, 50) AS rh,
    coalesce(wind_speed_10m, 5) AS v, coalesce(cloud_cover, 50) AS cc
  FROM {weather_obs}
), r AS (
  SELECT obs_id, rule_order, rule_id, priority FROM w, (VALUES
    (1, 'extreme_heat', 'High'), (2, 'evening_peak', 'High'), (3, 'wind_available', 'Medium'), (4, 'overcast', 'Medium'),
    (5, 'humid_heat', 'Medium'), (6, 'cold', 'Medium'), (7, 'calm', 'Low'), (8, 'night_off_peak', 'Low')) rules(rule_order, rule_id, priority)
  WHERE CASE rule_id WHEN 'extreme_heat' THEN t > 35 WHEN 'evening_peak' THEN h BETWEEN 18 AND 21
                     WHEN 'wind_available' THEN v BETWEEN 3 AND 12 WHEN 'overcast' THEN cc > 70
                     WHEN 'humid_heat' THEN rh > 80 AND t > 30 WHEN 'cold' THEN t < 10 WHEN 'calm' THEN v < 3
                     ELSE h >= 22 OR h <= 5 END
)
SELECT obs_id, CAST(row_number() OVER (PARTITION BY obs_id ORDER BY rule_order) AS INTEGER) AS position, rule_id, priority FROM r
