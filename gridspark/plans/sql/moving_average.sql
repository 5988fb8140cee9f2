SELECT series_id, ts, moving_avg FROM (
  SELECT series_id, ts, row_number() OVER o AS rn,
    CASE WHEN count(demand_mw) OVER f = 24 THEN avg(demand_mw) OVER f END AS moving_avg
  FROM {demand_ingest}
  WINDOW o AS (PARTITION BY series_id ORDER BY ts), f AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
) WHERE rn >= 24
