WITH j AS (
  SELECT f.series_id, f.model, d.demand_mw AS y, f.lower_mw, f.predicted_mw, f.upper_mw
  FROM {latest_issue} f
  JOIN (SELECT * FROM {demand_ingest} WHERE NOT is_filled) d ON d.series_id = f.series_id AND d.ts = f.target_ts
), l AS (
  SELECT series_id, model,
    avg(greatest((0.1 - 1) * (y - lower_mw), 0.1 * (y - lower_mw))) AS loss_q10,
    avg(greatest((0.5 - 1) * (y - predicted_mw), 0.5 * (y - predicted_mw))) AS loss_q50,
    avg(greatest((0.9 - 1) * (y - upper_mw), 0.9 * (y - upper_mw))) AS loss_q90
  FROM j GROUP BY 1, 2
)
SELECT *, (coalesce(loss_q10, 0) + coalesce(loss_q50, 0) + coalesce(loss_q90, 0))
  / nullif((loss_q10 IS NOT NULL)::INT + (loss_q50 IS NOT NULL)::INT + (loss_q90 IS NOT NULL)::INT, 0) AS pinball
FROM l
