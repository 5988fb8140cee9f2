WITH w AS (SELECT site_id, ts, temperature_2m, relative_humidity, wind_speed_10m FROM {weather_hours}),
d AS (SELECT series_id AS site_id, ts AS demand_ts, demand_mw FROM {demand_ingest}),
matched AS (SELECT DISTINCT w.site_id FROM w JOIN d ON d.site_id = w.site_id AND d.demand_ts = w.ts),
wp AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS position FROM w WHERE site_id NOT IN (SELECT site_id FROM matched)),
dp AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY demand_ts) AS position FROM d WHERE site_id NOT IN (SELECT site_id FROM matched))
SELECT wp.site_id, wp.ts, dp.demand_ts, wp.position, temperature_2m, relative_humidity, wind_speed_10m, demand_mw
FROM wp JOIN dp USING (site_id, position)
