SELECT obs_id, least(solar, 40) AS solar, least(wind, 35) AS wind, least(hydro, 50) AS hydro, greatest(thermal, 20) AS thermal,
  least(solar, 40) + least(wind, 35) + least(hydro, 50) + greatest(thermal, 20) AS total
FROM {mix}
