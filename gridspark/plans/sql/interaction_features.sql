SELECT obs_id, site_id, ts,
  temperature_2m * hour(ts) AS temp_hour_interaction,
  temperature_2m * (hour(ts) BETWEEN 7 AND 9 OR hour(ts) BETWEEN 17 AND 21)::INT AS temp_peak_interaction,
  wind_speed_10m * (100 - cloud_cover) / 100 AS wind_cloud_interaction
FROM {weather_obs}
