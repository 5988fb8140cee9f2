SELECT series_id, ts,
  CASE WHEN i < trunc(n * 0.7) THEN 'train' WHEN i < trunc(n * (0.7 + 0.15)) THEN 'val' ELSE 'test' END AS split
FROM (SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS i,
             count(*) OVER (PARTITION BY series_id) AS n FROM {demand_ingest})
