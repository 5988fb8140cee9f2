WITH j AS (
  SELECT d.series_id, d.ts, d.demand_mw AS mwh, m.obs_id IS NOT NULL AS has_mix,
    CASE WHEN m.obs_id IS NOT NULL THEN d.demand_mw * (m.solar * 0.05 + m.wind * 0.01 + m.hydro * 0.02 + m.thermal * 0.95) / 100
         ELSE d.demand_mw * 0.82 END AS emissions
  FROM {demand_ingest} d LEFT JOIN {hourly_mix} m ON m.site_id = d.series_id AND m.ts = d.ts
)
SELECT series_id, ts, mwh, emissions, CASE WHEN mwh <> 0 THEN emissions / mwh END AS emissions_per_mwh,
  emissions / 21 AS trees, emissions * 3700 AS car_km, has_mix
FROM j
