SELECT obs_id, site_id, ts,
  CASE WHEN wind_speed_10m * 3.6 > 30 THEN 'stormy'
       WHEN relative_humidity > 80 AND wind_speed_10m * 3.6 > 15 THEN 'rainy'
       WHEN relative_humidity > 75 THEN 'cloudy'
       WHEN wind_speed_10m * 3.6 > 20 THEN 'windy'
       ELSE 'sunny' END AS weather_condition
FROM {weather_obs}
