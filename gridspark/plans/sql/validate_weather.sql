WITH w AS (SELECT * FROM {weather_obs}),
a AS (
  SELECT site_id, count(*) AS rows,
    count_if(temperature_2m < -30 OR temperature_2m > 55) AS temperature_violations,
    count_if(relative_humidity < 0 OR relative_humidity > 100) AS humidity_violations,
    count_if(wind_speed_10m < 0 OR wind_speed_10m > 50) AS wind_violations,
    count_if(solar_radiation < 0 OR solar_radiation > 12) AS solar_violations
  FROM w GROUP BY 1
)
SELECT *, greatest(0, 100 - 100.0 * (temperature_violations + humidity_violations + wind_violations + solar_violations) / rows) AS score,
  CASE WHEN greatest(0, 100 - 100.0 * (temperature_violations + humidity_violations + wind_violations + solar_violations) / rows) >= 80
       THEN 'PASS' ELSE 'FAIL' END AS status
FROM a
