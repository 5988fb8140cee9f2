WITH observed AS (SELECT *, false AS is_imputed FROM {daily_weather_rollup}),
rng AS (SELECT min(CAST(ts AS DATE)) AS lo, max(CAST(ts AS DATE)) AS hi FROM site_weather),
missing AS (SELECT DISTINCT site_id FROM grid_sites WHERE site_id NOT IN (SELECT site_id FROM observed))
SELECT * FROM observed
UNION ALL
SELECT m.site_id, CAST(d AS TIMESTAMP) AS ts, 25.0, 30.0, 20.0, 60.0, 5.0, 7.5, 5.0, 0.0, 30.0, 1013.0, true
FROM missing m, rng, unnest(generate_series(rng.lo, rng.hi, INTERVAL 1 DAY)) AS t(d)
