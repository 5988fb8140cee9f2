WITH w AS (SELECT * FROM {weather_obs}),
y AS (SELECT year(max(ts)) AS yr FROM site_weather),
obs AS (
  SELECT site_id, month(ts) AS month, avg(temperature_2m) AS temperature_2m, avg(relative_humidity) AS relative_humidity,
    avg(wind_speed_10m) AS wind_speed_10m, avg(solar_radiation) AS solar_radiation, false AS is_default
  FROM w, y WHERE year(ts) BETWEEN y.yr - 5 AND y.yr - 1 GROUP BY 1, 2
)
SELECT * FROM obs
UNION ALL
SELECT s.site_id, m AS month, 15 + 10 * sin(2 * pi() * m / 12), 60 + 15 * sin(2 * pi() * m / 12), 5.0,
  4 + 2 * sin(2 * pi() * m / 12), true
FROM (SELECT DISTINCT site_id FROM grid_sites WHERE site_id NOT IN (SELECT site_id FROM obs)) s, range(1, 13) t(m)
