WITH w AS (
  SELECT obs_id, coalesce(cloud_cover, 50) AS cc, coalesce(wind_speed_10m, 5) AS v FROM {weather_obs}
), r AS (
  SELECT obs_id, list_filter([CASE WHEN cc < 30 THEN 'clear_sky' WHEN cc > 70 THEN 'overcast' END,
                              CASE WHEN v BETWEEN 3 AND 12 THEN 'good_wind' WHEN v < 3 THEN 'low_wind' END,
                              CASE WHEN 75 < 40 THEN 'low_water' END], lambda x: x IS NOT NULL) AS reasons
  FROM w
)
SELECT obs_id, CASE WHEN len(reasons) = 0 THEN ['normal'] ELSE reasons END AS reasons FROM r
