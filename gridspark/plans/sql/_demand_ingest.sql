WITH r AS (
  SELECT series_id, ts, CASE WHEN isnan(demand_mw) THEN NULL ELSE demand_mw END AS v, received_at, reading_id
  FROM demand_readings WHERE ts IS NOT NULL
), latest AS (
  SELECT series_id, ts, v FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY received_at DESC, reading_id DESC) AS rn FROM r
  ) WHERE rn = 1 AND v IS NOT NULL
), hourly AS (
  SELECT series_id, date_trunc('hour', ts) AS ts, avg(v) AS v FROM latest GROUP BY 1, 2
), spine AS (
  SELECT series_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM hourly GROUP BY 1
), joined AS (
  SELECT s.series_id, s.ts, h.v FROM spine s LEFT JOIN hourly h ON s.series_id = h.series_id AND s.ts = h.ts
), nb AS (
  SELECT *,
    last_value(CASE WHEN v IS NOT NULL THEN ts END IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
    last_value(v IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN v IS NOT NULL THEN ts END IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt,
    first_value(v IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM joined
)
SELECT series_id, ts,
  CASE WHEN v IS NOT NULL THEN v
       ELSE pv + (nv - pv) * (epoch(ts) - epoch(pt)) / (epoch(nt) - epoch(pt)) END AS demand_mw,
  v IS NULL AS is_filled
FROM nb
