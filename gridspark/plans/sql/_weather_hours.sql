SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY obs_id) AS rn FROM site_weather
) WHERE rn = 1
