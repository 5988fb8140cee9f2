WITH pr AS (SELECT * FROM {pairs}),
agg AS (
  SELECT series_id, model, count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
    100 * avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
    avg(200 * abs(y - p) / (abs(y) + abs(p) + 1e-8)) AS smape,
    avg(y) AS ybar, sum((y - p) * (y - p)) AS sse
  FROM pr GROUP BY 1, 2
), sst AS (
  SELECT pr.series_id, pr.model, sum((pr.y - a.ybar) * (pr.y - a.ybar)) AS sst
  FROM pr JOIN agg a USING (series_id, model) GROUP BY 1, 2
), m AS (
  SELECT a.*, CASE WHEN ybar <= 0 THEN 100 ELSE 100 * mae / ybar END AS mae_pct,
    CASE WHEN s.sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / s.sst END AS r2
  FROM agg a JOIN sst s USING (series_id, model)
)
SELECT series_id, model, n, mae, rmse, mape, smape, mae_pct, r2, greatest(0, 100 - mape) AS simple_accuracy,
  0.6 * greatest(0, 100 - mape) + 0.4 * least(100, greatest(0, 100 * r2)) AS accuracy
FROM m
