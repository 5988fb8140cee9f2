SELECT obs_id, least(2 * solar, 30) AS solar_2030, least(1.5 * wind, 25) AS wind_2030, hydro AS hydro_2030,
  greatest(100 - 2 * solar - 1.5 * wind - hydro, 25) AS thermal_2030
FROM {mix}
