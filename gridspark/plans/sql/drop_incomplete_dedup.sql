SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY obs_id) AS rn FROM site_weather
  WHERE temperature_2m IS NOT NULL AND NOT isnan(temperature_2m)
    AND relative_humidity IS NOT NULL AND NOT isnan(relative_humidity)
    AND wind_speed_10m IS NOT NULL AND NOT isnan(wind_speed_10m)
    AND wind_speed_50m IS NOT NULL AND NOT isnan(wind_speed_50m)
    AND solar_radiation IS NOT NULL AND NOT isnan(solar_radiation)
    AND cloud_cover IS NOT NULL AND NOT isnan(cloud_cover)
    AND precipitation IS NOT NULL AND NOT isnan(precipitation)
    AND surface_pressure IS NOT NULL AND NOT isnan(surface_pressure)
) WHERE rn = 1
