WITH l AS (SELECT series_id, model, max(issued_at) AS issued_at FROM submitted_forecasts GROUP BY 1, 2),
r AS (SELECT f.* FROM submitted_forecasts f JOIN l USING (series_id, model, issued_at))
SELECT series_id, model, issued_at, avg(predicted_mw) AS mean_mw, max(predicted_mw) AS peak_mw, min(predicted_mw) AS min_mw,
  count(predicted_mw) AS hours,
  (SELECT min(r2.target_ts) FROM r r2 WHERE r2.series_id = r.series_id AND r2.model = r.model
     AND r2.predicted_mw = max(r.predicted_mw)) AS peak_ts
FROM r GROUP BY 1, 2, 3
