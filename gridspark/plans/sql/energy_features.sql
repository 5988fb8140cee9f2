SELECT obs_id, site_id, ts,
  CASE WHEN temperature_2m IS NULL THEN NULL ELSE greatest(0, 18 - temperature_2m) END AS heating_degree,
  CASE WHEN temperature_2m IS NULL THEN NULL ELSE greatest(0, temperature_2m - 21) END AS cooling_degree,
  abs(temperature_2m - 19.5) AS temp_deviation,
  temperature_2m + 0.5 * (relative_humidity - 50) AS heat_index,
  100 - relative_humidity AS humidity_deficit,
  coalesce((relative_humidity > 70)::INT, 0) AS humidity_stress,
  CASE WHEN wind_speed_10m BETWEEN 3 AND 25 THEN pow((wind_speed_10m - 3) / 22, 3) ELSE 0 END AS wind_power_potential,
  solar_radiation / 12 * 100 AS solar_potential,
  temperature_2m * relative_humidity / 100 AS temp_humidity_interaction
FROM {weather_obs}
