WITH p AS (
  SELECT payload_id, site_id, fetched_at, request_start,
    coalesce(TRY_CAST(json_extract(payload, '$.current.temperature_2m') AS DOUBLE), bt) AS t,
    coalesce(TRY_CAST(json_extract(payload, '$.current.relative_humidity_2m') AS DOUBLE), bh) AS rh,
    coalesce(TRY_CAST(json_extract(payload, '$.current.wind_speed_10m') AS DOUBLE), bw) AS v
  FROM {forecast_payloads}
)
SELECT payload_id, site_id, fetched_at, request_start, round_even(t, 1) AS temperature,
  CAST(least(100, greatest(0, round_even(rh, 0))) AS INTEGER) AS humidity, greatest(0, round_even(v, 1)) AS wind_speed,
  CASE WHEN v > 30 THEN 'stormy' WHEN rh > 80 AND v > 15 THEN 'rainy' WHEN rh > 75 THEN 'cloudy' WHEN v > 20 THEN 'windy'
       ELSE 'sunny' END AS weather_condition
FROM p
