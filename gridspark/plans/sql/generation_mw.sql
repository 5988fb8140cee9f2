SELECT d.series_id, d.ts, d.demand_mw, d.demand_mw * m.solar / 100 AS solar_mw, d.demand_mw * m.wind / 100 AS wind_mw,
  d.demand_mw * m.hydro / 100 AS hydro_mw, d.demand_mw * m.thermal / 100 AS thermal_mw,
  d.demand_mw * m.solar / 100 + d.demand_mw * m.wind / 100 + d.demand_mw * m.hydro / 100 + d.demand_mw * m.thermal / 100 AS total_mw
FROM {demand_ingest} d JOIN {hourly_mix} m ON m.site_id = d.series_id AND m.ts = d.ts
