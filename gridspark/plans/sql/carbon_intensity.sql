SELECT obs_id, 0.05 * solar + 0.01 * wind + 0.02 * hydro + 0.95 * thermal AS carbon_intensity,
  solar + wind + hydro AS renewable_share
FROM {mix}
