WITH w AS (SELECT * FROM {weather_obs}),
nb AS (SELECT *,
  last_value(CASE WHEN temperature_2m IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_temperature_2m,
  last_value(temperature_2m IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_temperature_2m,
  first_value(CASE WHEN temperature_2m IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_temperature_2m,
  first_value(temperature_2m IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_temperature_2m,
  last_value(CASE WHEN relative_humidity IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_relative_humidity,
  last_value(relative_humidity IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_relative_humidity,
  first_value(CASE WHEN relative_humidity IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_relative_humidity,
  first_value(relative_humidity IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_relative_humidity,
  last_value(CASE WHEN wind_speed_10m IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_wind_speed_10m,
  last_value(wind_speed_10m IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_wind_speed_10m,
  first_value(CASE WHEN wind_speed_10m IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_wind_speed_10m,
  first_value(wind_speed_10m IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_wind_speed_10m,
  last_value(CASE WHEN wind_speed_50m IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_wind_speed_50m,
  last_value(wind_speed_50m IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_wind_speed_50m,
  first_value(CASE WHEN wind_speed_50m IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_wind_speed_50m,
  first_value(wind_speed_50m IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_wind_speed_50m,
  last_value(CASE WHEN solar_radiation IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_solar_radiation,
  last_value(solar_radiation IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_solar_radiation,
  first_value(CASE WHEN solar_radiation IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_solar_radiation,
  first_value(solar_radiation IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_solar_radiation,
  last_value(CASE WHEN cloud_cover IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_cloud_cover,
  last_value(cloud_cover IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_cloud_cover,
  first_value(CASE WHEN cloud_cover IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_cloud_cover,
  first_value(cloud_cover IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_cloud_cover,
  last_value(CASE WHEN precipitation IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_precipitation,
  last_value(precipitation IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_precipitation,
  first_value(CASE WHEN precipitation IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_precipitation,
  first_value(precipitation IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_precipitation,
  last_value(CASE WHEN surface_pressure IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt_surface_pressure,
  last_value(surface_pressure IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_surface_pressure,
  first_value(CASE WHEN surface_pressure IS NOT NULL THEN epoch(ts) END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt_surface_pressure,
  first_value(surface_pressure IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_surface_pressure
FROM w)
SELECT obs_id, site_id, ts,
  CASE WHEN temperature_2m IS NOT NULL THEN temperature_2m
    WHEN pv_temperature_2m IS NOT NULL AND nv_temperature_2m IS NOT NULL THEN
      CASE WHEN nt_temperature_2m = pt_temperature_2m THEN pv_temperature_2m ELSE pv_temperature_2m + (nv_temperature_2m - pv_temperature_2m) * (epoch(ts) - pt_temperature_2m) / (nt_temperature_2m - pt_temperature_2m) END
    ELSE coalesce(pv_temperature_2m, nv_temperature_2m) END AS temperature_2m,
  CASE WHEN relative_humidity IS NOT NULL THEN relative_humidity
    WHEN pv_relative_humidity IS NOT NULL AND nv_relative_humidity IS NOT NULL THEN
      CASE WHEN nt_relative_humidity = pt_relative_humidity THEN pv_relative_humidity ELSE pv_relative_humidity + (nv_relative_humidity - pv_relative_humidity) * (epoch(ts) - pt_relative_humidity) / (nt_relative_humidity - pt_relative_humidity) END
    ELSE coalesce(pv_relative_humidity, nv_relative_humidity) END AS relative_humidity,
  CASE WHEN wind_speed_10m IS NOT NULL THEN wind_speed_10m
    WHEN pv_wind_speed_10m IS NOT NULL AND nv_wind_speed_10m IS NOT NULL THEN
      CASE WHEN nt_wind_speed_10m = pt_wind_speed_10m THEN pv_wind_speed_10m ELSE pv_wind_speed_10m + (nv_wind_speed_10m - pv_wind_speed_10m) * (epoch(ts) - pt_wind_speed_10m) / (nt_wind_speed_10m - pt_wind_speed_10m) END
    ELSE coalesce(pv_wind_speed_10m, nv_wind_speed_10m) END AS wind_speed_10m,
  CASE WHEN wind_speed_50m IS NOT NULL THEN wind_speed_50m
    WHEN pv_wind_speed_50m IS NOT NULL AND nv_wind_speed_50m IS NOT NULL THEN
      CASE WHEN nt_wind_speed_50m = pt_wind_speed_50m THEN pv_wind_speed_50m ELSE pv_wind_speed_50m + (nv_wind_speed_50m - pv_wind_speed_50m) * (epoch(ts) - pt_wind_speed_50m) / (nt_wind_speed_50m - pt_wind_speed_50m) END
    ELSE coalesce(pv_wind_speed_50m, nv_wind_speed_50m) END AS wind_speed_50m,
  CASE WHEN solar_radiation IS NOT NULL THEN solar_radiation
    WHEN pv_solar_radiation IS NOT NULL AND nv_solar_radiation IS NOT NULL THEN
      CASE WHEN nt_solar_radiation = pt_solar_radiation THEN pv_solar_radiation ELSE pv_solar_radiation + (nv_solar_radiation - pv_solar_radiation) * (epoch(ts) - pt_solar_radiation) / (nt_solar_radiation - pt_solar_radiation) END
    ELSE coalesce(pv_solar_radiation, nv_solar_radiation) END AS solar_radiation,
  CASE WHEN cloud_cover IS NOT NULL THEN cloud_cover
    WHEN pv_cloud_cover IS NOT NULL AND nv_cloud_cover IS NOT NULL THEN
      CASE WHEN nt_cloud_cover = pt_cloud_cover THEN pv_cloud_cover ELSE pv_cloud_cover + (nv_cloud_cover - pv_cloud_cover) * (epoch(ts) - pt_cloud_cover) / (nt_cloud_cover - pt_cloud_cover) END
    ELSE coalesce(pv_cloud_cover, nv_cloud_cover) END AS cloud_cover,
  CASE WHEN precipitation IS NOT NULL THEN precipitation
    WHEN pv_precipitation IS NOT NULL AND nv_precipitation IS NOT NULL THEN
      CASE WHEN nt_precipitation = pt_precipitation THEN pv_precipitation ELSE pv_precipitation + (nv_precipitation - pv_precipitation) * (epoch(ts) - pt_precipitation) / (nt_precipitation - pt_precipitation) END
    ELSE coalesce(pv_precipitation, nv_precipitation) END AS precipitation,
  CASE WHEN surface_pressure IS NOT NULL THEN surface_pressure
    WHEN pv_surface_pressure IS NOT NULL AND nv_surface_pressure IS NOT NULL THEN
      CASE WHEN nt_surface_pressure = pt_surface_pressure THEN pv_surface_pressure ELSE pv_surface_pressure + (nv_surface_pressure - pv_surface_pressure) * (epoch(ts) - pt_surface_pressure) / (nt_surface_pressure - pt_surface_pressure) END
    ELSE coalesce(pv_surface_pressure, nv_surface_pressure) END AS surface_pressure,
  ((temperature_2m IS NULL AND coalesce(pv_temperature_2m, nv_temperature_2m) IS NOT NULL)::INT + (relative_humidity IS NULL AND coalesce(pv_relative_humidity, nv_relative_humidity) IS NOT NULL)::INT + (wind_speed_10m IS NULL AND coalesce(pv_wind_speed_10m, nv_wind_speed_10m) IS NOT NULL)::INT + (wind_speed_50m IS NULL AND coalesce(pv_wind_speed_50m, nv_wind_speed_50m) IS NOT NULL)::INT + (solar_radiation IS NULL AND coalesce(pv_solar_radiation, nv_solar_radiation) IS NOT NULL)::INT + (cloud_cover IS NULL AND coalesce(pv_cloud_cover, nv_cloud_cover) IS NOT NULL)::INT + (precipitation IS NULL AND coalesce(pv_precipitation, nv_precipitation) IS NOT NULL)::INT + (surface_pressure IS NULL AND coalesce(pv_surface_pressure, nv_surface_pressure) IS NOT NULL)::INT) AS filled_count
FROM nb
