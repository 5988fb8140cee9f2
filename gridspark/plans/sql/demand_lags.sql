WITH w AS (SELECT site_id, ts FROM {weather_hours}),
d AS (SELECT series_id AS site_id, ts, demand_mw FROM {demand_ingest}),
s AS (SELECT w.site_id, w.ts, d.demand_mw FROM w JOIN d USING (site_id, ts)),
l AS (
  SELECT site_id, ts,
    lag(demand_mw, 1) OVER o AS demand_lag_1h, lag(demand_mw, 2) OVER o AS demand_lag_2h,
    lag(demand_mw, 3) OVER o AS demand_lag_3h, lag(demand_mw, 6) OVER o AS demand_lag_6h,
    lag(demand_mw, 12) OVER o AS demand_lag_12h, lag(demand_mw, 24) OVER o AS demand_lag_24h,
    lag(demand_mw, 48) OVER o AS demand_lag_48h, lag(demand_mw, 72) OVER o AS demand_lag_72h,
    lag(demand_mw, 168) OVER o AS demand_lag_168h
  FROM s WINDOW o AS (PARTITION BY site_id ORDER BY ts)
)
SELECT w.site_id, w.ts, l.* EXCLUDE (site_id, ts) FROM w LEFT JOIN l USING (site_id, ts)
