WITH h AS (
  SELECT series_id, demand_mw, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rn
  FROM {demand_ingest} WHERE ts <= (SELECT max(ts) FROM demand_readings)
), a AS (
  SELECT series_id, count(*) AS n, max(CASE WHEN rn = 24 THEN demand_mw END) AS lag_24,
    max(CASE WHEN rn = 48 THEN demand_mw END) AS lag_48, max(CASE WHEN rn = 168 THEN demand_mw END) AS lag_168,
    avg(CASE WHEN rn <= 24 THEN demand_mw END) AS m24, avg(CASE WHEN rn <= 168 THEN demand_mw END) AS m168
  FROM h GROUP BY 1
)
SELECT series_id, n, lag_24, lag_48, lag_168, CASE WHEN n >= 24 THEN m24 END AS mean_24,
  CASE WHEN n >= 24 THEN m168 END AS mean_168
FROM a
