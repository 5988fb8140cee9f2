WITH a AS (SELECT max(ts) AS as_of FROM site_weather),
w AS (
  SELECT site_id, ts, obs_id, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS t,
    CASE WHEN isnan(relative_humidity) THEN NULL ELSE relative_humidity END AS rh,
    CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS v
  FROM site_weather, a WHERE ts > a.as_of - INTERVAL 3 DAY AND ts <= a.as_of
), l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts DESC, obs_id) AS rn FROM w) WHERE rn = 1)
SELECT g.site_id, l.ts,
  CASE WHEN l.site_id IS NULL THEN 20.0 ELSE l.t END AS temperature_2m,
  CASE WHEN l.site_id IS NULL THEN 60.0 ELSE l.rh END AS relative_humidity,
  CASE WHEN l.site_id IS NULL THEN 5.0 ELSE l.v END AS wind_speed_10m,
  CASE WHEN l.site_id IS NULL THEN 0.0 WHEN l.t IS NULL THEN NULL ELSE greatest(0, 18 - l.t) END AS heating_degree,
  CASE WHEN l.site_id IS NULL THEN 0.0 WHEN l.t IS NULL THEN NULL ELSE greatest(0, l.t - 21) END AS cooling_degree,
  l.site_id IS NULL AS is_default
FROM grid_sites g LEFT JOIN l USING (site_id)
