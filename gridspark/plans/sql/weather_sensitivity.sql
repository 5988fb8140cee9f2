WITH a AS (SELECT site_id, CASE WHEN temperature_2m BETWEEN -50 AND 60 THEN temperature_2m END AS t, demand_mw FROM {align_weather_demand})
SELECT site_id,
  regr_slope(CASE WHEN t > 21 THEN demand_mw END, CASE WHEN t > 21 THEN t END) AS cooling_slope_mw_per_c,
  count_if(t > 21 AND demand_mw IS NOT NULL) AS cooling_hours,
  regr_slope(CASE WHEN t < 18 THEN demand_mw END, CASE WHEN t < 18 THEN t END) AS heating_slope_mw_per_c,
  count_if(t < 18 AND demand_mw IS NOT NULL) AS heating_hours
FROM a GROUP BY 1
