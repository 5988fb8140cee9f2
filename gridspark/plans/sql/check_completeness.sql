WITH r AS (SELECT DISTINCT ON (reading_id) series_id, ts FROM demand_readings WHERE ts IS NOT NULL ORDER BY reading_id),
s AS (SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows FROM r GROUP BY 1),
g AS (SELECT s.series_id, count(DISTINCT r.ts) AS on_grid FROM r JOIN s USING (series_id)
      WHERE (epoch_us(r.ts) - epoch_us(s.first_ts)) % 3600000000 = 0 GROUP BY 1),
e AS (SELECT s.*, CAST(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 3600000000.0) + 1 AS BIGINT) AS expected FROM s)
SELECT e.series_id, first_ts, last_ts, rows, expected, rows / expected AS completeness,
  expected - coalesce(on_grid, 0) AS missing_count,
  CASE WHEN rows / expected >= 0.95 THEN 'PASS' ELSE 'FAIL' END AS status
FROM e LEFT JOIN g USING (series_id)
