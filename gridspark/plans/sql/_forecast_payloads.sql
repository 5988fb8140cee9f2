SELECT l.payload_id, l.site_id, l.fetched_at, l.request_start, l.payload,
  coalesce(g.base_temp, 25) AS bt, coalesce(g.base_humidity, 55) AS bh, coalesce(g.base_wind, 10) AS bw
FROM landed_payloads l LEFT JOIN grid_sites g ON g.site_id = l.site_id
WHERE l.feed = 'weather_forecast' AND json_valid(l.payload)
