WITH d AS (SELECT * FROM {demand_ingest}),
s AS (
  SELECT series_id, arg_max(demand_mw, ts) AS latest_mw, avg(demand_mw) AS mean_mw, max(demand_mw) AS max_mw,
    min(demand_mw) AS min_mw, stddev_samp(demand_mw) AS std_mw, count(*) AS rows
  FROM d GROUP BY 1
), t AS (SELECT site_id AS series_id, avg(temperature_2m) AS mean_temperature FROM {weather_obs} GROUP BY 1)
SELECT s.*, t.mean_temperature,
  CASE WHEN mean_mw <> 0 THEN (latest_mw - mean_mw) / mean_mw * 100 END AS pct_vs_mean
FROM s LEFT JOIN t USING (series_id)
