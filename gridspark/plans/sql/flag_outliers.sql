WITH d AS (SELECT * FROM {demand_ingest}),
q AS (SELECT series_id, quantile_cont(demand_mw, 0.25) AS q1, quantile_cont(demand_mw, 0.75) AS q3 FROM d GROUP BY 1)
SELECT d.series_id, d.ts, d.demand_mw, q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound,
  coalesce(d.demand_mw < q1 - 3 * (q3 - q1) OR d.demand_mw > q3 + 3 * (q3 - q1), false) AS is_outlier
FROM d JOIN q USING (series_id)
