WITH pr AS (SELECT * FROM {pairs}),
nm AS (SELECT count(DISTINCT model) AS k FROM submitted_forecasts),
common AS (SELECT series_id, target_ts FROM pr GROUP BY 1, 2 HAVING count(DISTINCT model) = (SELECT k FROM nm)),
kept AS (SELECT pr.* FROM pr JOIN common USING (series_id, target_ts)),
agg AS (
  SELECT model, count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
    100 * avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
    avg(200 * abs(y - p) / (abs(y) + abs(p) + 1e-8)) AS smape, avg(y) AS ybar, sum((y - p) * (y - p)) AS sse,
    var_pop(y) * count(*) AS sst
  FROM kept GROUP BY 1
), m AS (
  SELECT model, mae, rmse, mape, smape, CASE WHEN ybar <= 0 THEN 100 ELSE 100 * mae / ybar END AS mae_pct,
    CASE WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2,
    greatest(0, 100 - mape) AS simple_accuracy
  FROM agg
), full_m AS (
  SELECT d.model, m.mae, m.rmse, m.mape, m.smape, m.mae_pct, m.r2, m.simple_accuracy,
    0.6 * m.simple_accuracy + 0.4 * least(100, greatest(0, 100 * m.r2)) AS accuracy
  FROM (SELECT DISTINCT model FROM submitted_forecasts) d LEFT JOIN m USING (model)
)
SELECT model, metric, coalesce(value, 0) AS value FROM full_m
UNPIVOT INCLUDE NULLS (value FOR metric IN (mae, rmse, mape, smape, mae_pct, r2, simple_accuracy, accuracy))
