WITH p AS (
  SELECT * FROM landed_payloads WHERE feed = 'generation' AND http_status = 200 AND json_valid(payload)
), recs AS (
  SELECT payload_id, entity_code AS req_entity, request_start, request_end, fetched_at,
    unnest(CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]')
                ELSE coalesce(json_extract(payload, '$.data[*]'), []) END) AS r
  FROM p
), f AS (
  SELECT payload_id, req_entity, request_start, request_end, fetched_at,
    json_extract_string(r, '$.entity_code') AS entity_code,
    CAST(try_strptime(json_extract_string(r, '$.date'), '%Y-%m-%d') AS DATE) AS date,
    json_extract_string(r, '$.series') AS series,
    TRY_CAST(json_extract(r, '$.is_aggregate_series') AS BOOLEAN) AS is_aggregate_series,
    TRY_CAST(json_extract(r, '$.generation_twh') AS DOUBLE) AS generation_twh,
    TRY_CAST(json_extract(r, '$.share_of_generation_pct') AS DOUBLE) AS share_of_generation_pct
  FROM recs
), k AS (
  SELECT * FROM f WHERE date IS NOT NULL AND entity_code = req_entity AND date BETWEEN request_start AND request_end
)
SELECT entity_code, date, series, is_aggregate_series, generation_twh, share_of_generation_pct, payload_id FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_code, date, series ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM k
) WHERE rn = 1
