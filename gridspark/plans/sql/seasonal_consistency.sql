WITH m AS (SELECT series_id, month(ts) AS m, avg(demand_mw) AS mm FROM {demand_ingest} GROUP BY 1, 2),
a AS (
  SELECT series_id, avg(CASE WHEN m IN (12, 1, 2) THEN mm END) AS w, avg(CASE WHEN m IN (4, 5, 6) THEN mm END) AS s,
    count_if(m IN (12, 1, 2, 4, 5, 6)) AS k
  FROM m GROUP BY 1
)
SELECT series_id, CASE WHEN k = 6 THEN w END AS winter_mean, CASE WHEN k = 6 THEN s END AS spring_mean,
  CASE WHEN k < 6 THEN 'UNKNOWN' WHEN w < s THEN 'WARNING' ELSE 'PASS' END AS status
FROM a
