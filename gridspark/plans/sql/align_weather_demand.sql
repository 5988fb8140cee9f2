SELECT w.site_id, w.ts, temperature_2m, relative_humidity, wind_speed_10m, wind_speed_50m, solar_radiation, cloud_cover,
  precipitation, surface_pressure, d.demand_mw
FROM {weather_hours} w JOIN {demand_ingest} d ON d.series_id = w.site_id AND d.ts = w.ts
