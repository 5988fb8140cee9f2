WITH p AS (
  SELECT * FROM landed_payloads WHERE feed = 'daily_weather' AND http_status = 200 AND json_valid(payload)
), k AS (
  SELECT payload_id, site_id, fetched_at, payload,
    unnest(json_keys(payload, '$.properties.parameter.ALLSKY_SFC_SW_DWN')) AS k
  FROM p
), r AS (
  SELECT site_id, CAST(try_strptime(k, '%Y%m%d') AS TIMESTAMP) AS ts,
    TRY_CAST(json_extract(payload, '$.properties.parameter.T2M."' || k || '"') AS DOUBLE) AS temperature_2m,
    TRY_CAST(json_extract(payload, '$.properties.parameter.T2M_MAX."' || k || '"') AS DOUBLE) AS temperature_max,
    TRY_CAST(json_extract(payload, '$.properties.parameter.T2M_MIN."' || k || '"') AS DOUBLE) AS temperature_min,
    TRY_CAST(json_extract(payload, '$.properties.parameter.RH2M."' || k || '"') AS DOUBLE) AS relative_humidity,
    TRY_CAST(json_extract(payload, '$.properties.parameter.WS10M."' || k || '"') AS DOUBLE) AS wind_speed_10m,
    TRY_CAST(json_extract(payload, '$.properties.parameter.WS50M."' || k || '"') AS DOUBLE) AS wind_speed_50m,
    TRY_CAST(json_extract(payload, '$.properties.parameter.ALLSKY_SFC_SW_DWN."' || k || '"') AS DOUBLE) AS solar_radiation,
    TRY_CAST(json_extract(payload, '$.properties.parameter.PRECTOTCORR."' || k || '"') AS DOUBLE) AS precipitation,
    TRY_CAST(json_extract(payload, '$.properties.parameter.CLOUD_AMT."' || k || '"') AS DOUBLE) AS cloud_cover,
    TRY_CAST(json_extract(payload, '$.properties.parameter.PS."' || k || '"') AS DOUBLE) AS surface_pressure,
    payload_id, fetched_at
  FROM k WHERE try_strptime(k, '%Y%m%d') IS NOT NULL
)
SELECT * EXCLUDE (rn, fetched_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM r
) WHERE rn = 1
