WITH w AS (SELECT * FROM {weather_obs}),
daily AS (
  SELECT site_id, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS ts, avg(temperature_2m) AS temperature_2m,
    avg(relative_humidity) AS relative_humidity, avg(wind_speed_10m) AS wind_speed_10m
  FROM w GROUP BY 1, 2
)
SELECT site_id, ts, temperature_2m, temperature_2m + 5 AS temperature_max, temperature_2m - 5 AS temperature_min,
  relative_humidity, wind_speed_10m, wind_speed_10m * 1.5 AS wind_speed_50m, 5.0 AS solar_radiation,
  0.0 AS precipitation, 30.0 AS cloud_cover, 1013.0 AS surface_pressure
FROM daily
