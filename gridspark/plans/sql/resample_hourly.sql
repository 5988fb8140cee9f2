WITH r AS (
  SELECT series_id, date_trunc('hour', ts) AS h, CASE WHEN isnan(demand_mw) THEN NULL ELSE demand_mw END AS v
  FROM demand_readings WHERE ts IS NOT NULL
), agg AS (SELECT series_id, h, avg(v) AS demand_mw, count(v) AS readings FROM r GROUP BY 1, 2),
spine AS (SELECT series_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS ts FROM agg GROUP BY 1)
SELECT s.series_id, s.ts, a.demand_mw, coalesce(a.readings, 0) AS readings
FROM spine s LEFT JOIN agg a ON a.series_id = s.series_id AND a.h = s.ts
