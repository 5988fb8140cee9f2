WITH p AS (SELECT * FROM landed_payloads WHERE feed = 'daily_weather' AND site_id IS NOT NULL),
day AS (
  SELECT site_id, CAST(unnest(generate_series(CAST(min(request_start) AS TIMESTAMP), CAST(max(request_end) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM p GROUP BY 1
), ok AS (
  SELECT site_id, CAST(ts AS DATE) AS d FROM {daily_weather_ingest}
  WHERE temperature_2m <> -999 AND relative_humidity <> -999 AND wind_speed_10m <> -999
    AND NOT isnan(temperature_2m) AND NOT isnan(relative_humidity) AND NOT isnan(wind_speed_10m)
), missing AS (
  SELECT site_id, d, d - CAST(row_number() OVER (PARTITION BY site_id ORDER BY d) AS INTEGER) AS run
  FROM day ANTI JOIN ok USING (site_id, d)
), runs AS (SELECT site_id, min(d) AS b, max(d) AS e, CAST(count(*) AS INTEGER) AS days FROM missing GROUP BY site_id, run)
SELECT site_id, b AS request_start, e AS request_end, days,
  (SELECT count(*) FROM p WHERE p.site_id = runs.site_id AND p.request_start <= e AND p.request_end >= b AND p.request_start <= p.request_end) AS attempts
FROM runs
