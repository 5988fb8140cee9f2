SELECT obs_id, site_id, ts,
  CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
  CASE WHEN isnan(relative_humidity) THEN NULL ELSE relative_humidity END AS relative_humidity,
  CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m,
  CASE WHEN isnan(wind_speed_50m) THEN NULL ELSE wind_speed_50m END AS wind_speed_50m,
  CASE WHEN isnan(solar_radiation) THEN NULL ELSE solar_radiation END AS solar_radiation,
  CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END AS cloud_cover,
  CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
  CASE WHEN isnan(surface_pressure) THEN NULL ELSE surface_pressure END AS surface_pressure
FROM (SELECT DISTINCT ON (obs_id) * FROM site_weather ORDER BY obs_id)
