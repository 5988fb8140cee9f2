WITH r AS (
  SELECT series_id, ts, reading_id, CASE WHEN isnan(demand_mw) THEN NULL ELSE demand_mw END AS v
  FROM (SELECT DISTINCT ON (reading_id) * FROM demand_readings WHERE ts IS NOT NULL ORDER BY reading_id)
), f AS (
  SELECT *, last_value(v IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts, reading_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fv
  FROM r
), j AS (
  SELECT *, lag(fv) OVER (PARTITION BY series_id ORDER BY ts, reading_id) AS u FROM f
), a AS (
  SELECT series_id, count(*) AS n, count_if(v < 0) AS negatives, count_if(v = 0) AS zeros,
    count_if(fv IS NOT NULL AND u IS NOT NULL AND ((u <> 0 AND abs(fv - u) / abs(u) > 0.5) OR (u = 0 AND fv <> 0))) AS jumps
  FROM j GROUP BY 1
), s AS (
  SELECT *, greatest(0, 100 - 100.0 * negatives / n - CASE WHEN zeros > 0.01 * n THEN 50.0 * zeros / n ELSE 0 END
                     - 100.0 * jumps / n) AS score FROM a
)
SELECT *, CASE WHEN score >= 80 THEN 'PASS' ELSE 'FAIL' END AS status FROM s
