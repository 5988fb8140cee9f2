SELECT d.series_id, d.ts, d.demand_mw * (m.solar + m.wind + m.hydro) / 100 AS renewable_mwh,
  1000 * d.demand_mw * (m.solar + m.wind + m.hydro) / 100 * (0.95 - 0.01) AS avoided_kg,
  7.5 * d.demand_mw * (m.solar + m.wind + m.hydro) / 100 AS cost_saved
FROM {demand_ingest} d JOIN {hourly_mix} m ON m.site_id = d.series_id AND m.ts = d.ts
