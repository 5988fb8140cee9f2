WITH w AS (SELECT site_id, ts FROM {weather_hours}),
d AS (SELECT series_id AS site_id, ts, demand_mw FROM {demand_ingest}),
s AS (SELECT w.site_id, w.ts, d.demand_mw FROM w JOIN d USING (site_id, ts)),
l AS (
  SELECT site_id, ts,
    CASE WHEN count(demand_mw) OVER f24 = 24 THEN avg(demand_mw) OVER f24 END AS demand_rolling_mean_24h,
    CASE WHEN count(demand_mw) OVER f24 = 24 THEN stddev_samp(demand_mw) OVER f24 END AS demand_rolling_std_24h,
    CASE WHEN count(demand_mw) OVER f168 = 168 THEN avg(demand_mw) OVER f168 END AS demand_rolling_mean_168h
  FROM s WINDOW f24 AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
                f168 AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
)
SELECT w.site_id, w.ts, l.* EXCLUDE (site_id, ts) FROM w LEFT JOIN l USING (site_id, ts)
