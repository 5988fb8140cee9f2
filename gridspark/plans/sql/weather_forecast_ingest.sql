WITH p AS (SELECT * FROM {forecast_payloads}),
d AS (
  SELECT payload_id, site_id, bt, bh, bw, payload, CAST(k AS INTEGER) AS day_index,
    json_extract_string(payload, '$.daily.time[' || k || ']') AS time_k
  FROM p, range(CAST(coalesce(json_array_length(payload, '$.daily.time'), 0) AS BIGINT)) t(k)
), v AS (
  SELECT payload_id, site_id, day_index, CAST(time_k AS DATE) AS date,
    (CASE WHEN coalesce(json_array_length(payload, '$.daily.temperature_2m_max'), 0) > day_index
          THEN TRY_CAST(json_extract(payload, '$.daily.temperature_2m_max[' || day_index || ']') AS DOUBLE) ELSE bt END
     + CASE WHEN coalesce(json_array_length(payload, '$.daily.temperature_2m_min'), 0) > day_index
          THEN TRY_CAST(json_extract(payload, '$.daily.temperature_2m_min[' || day_index || ']') AS DOUBLE) ELSE bt END) / 2 AS t,
    CASE WHEN coalesce(json_array_length(payload, '$.daily.relative_humidity_2m_max'), 0) > day_index
         THEN TRY_CAST(json_extract(payload, '$.daily.relative_humidity_2m_max[' || day_index || ']') AS DOUBLE) ELSE bh END AS rh,
    CASE WHEN coalesce(json_array_length(payload, '$.daily.wind_speed_10m_max'), 0) > day_index
         THEN TRY_CAST(json_extract(payload, '$.daily.wind_speed_10m_max[' || day_index || ']') AS DOUBLE) ELSE bw END AS v
  FROM d
)
SELECT payload_id, site_id, day_index, date, round_even(t, 1) AS temperature,
  CASE WHEN rh IS NOT NULL THEN CAST(least(100, greatest(0, round_even(rh, 0))) AS INTEGER) END AS humidity,
  CASE WHEN v IS NOT NULL THEN greatest(0, round_even(v, 1)) END AS wind_speed,
  CASE WHEN v > 30 THEN 'stormy' WHEN rh > 80 AND v > 15 THEN 'rainy' WHEN rh > 75 THEN 'cloudy' WHEN v > 20 THEN 'windy'
       ELSE 'sunny' END AS weather_condition
FROM v
UNION ALL
SELECT c.payload_id, c.site_id, CAST(k AS INTEGER), CAST(c.request_start + INTERVAL (k) DAY AS DATE), c.temperature, c.humidity,
  c.wind_speed, c.weather_condition
FROM {current_weather} c JOIN (SELECT payload_id FROM {forecast_payloads}
                               WHERE coalesce(json_array_length(payload, '$.daily.time'), 0) = 0) e USING (payload_id),
  range(7) t(k)
