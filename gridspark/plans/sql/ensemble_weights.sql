WITH l AS (SELECT * FROM {latest_issue} WHERE predicted_mw IS NOT NULL),
p AS (
  SELECT a.series_id, a.target_ts, a.predicted_mw AS pred_a, b.predicted_mw AS pred_b, d.demand_mw AS actual_mw
  FROM (SELECT * FROM l WHERE model = 'mdl-alpha') a
  JOIN (SELECT * FROM l WHERE model = 'mdl-beta') b USING (series_id, target_ts)
  JOIN {demand_ingest} d ON d.series_id = a.series_id AND d.ts = a.target_ts
), v AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY target_ts) <= floor(count(*) OVER (PARTITION BY series_id) / 2) AS is_validation
  FROM p
), w AS (
  SELECT series_id, sum(CASE WHEN is_validation THEN (actual_mw - pred_b) * (pred_a - pred_b) END) AS num,
    sum(CASE WHEN is_validation THEN (pred_a - pred_b) * (pred_a - pred_b) END) AS den
  FROM v GROUP BY 1
)
SELECT v.series_id, target_ts, pred_a, pred_b, actual_mw, is_validation,
  CASE WHEN den IS NULL OR den = 0 THEN 0.5 ELSE least(1, greatest(0, num / den)) END AS weight_a,
  CASE WHEN den IS NULL OR den = 0 THEN 0.5 ELSE least(1, greatest(0, num / den)) END * pred_a
  + (1 - CASE WHEN den IS NULL OR den = 0 THEN 0.5 ELSE least(1, greatest(0, num / den)) END) * pred_b AS blended_mw
FROM v JOIN w USING (series_id)
