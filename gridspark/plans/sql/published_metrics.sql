WITH m AS (
  SELECT series_id, model, greatest(0, 100 - 100 * avg(abs(y - p) / abs(y))) AS accuracy, 100 * avg(abs(y - p) / abs(y)) AS mape,
    sqrt(avg((y - p) ** 2)) AS rmse, avg(abs(y - p)) AS mae, var_pop(y) * count(*) AS sst, sum((y - p) ** 2) AS sse
  FROM {pairs} WHERE y <> 0 GROUP BY 1, 2)
SELECT series_id, model, accuracy, mape, rmse, mae,
  CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2
FROM m WHERE accuracy > 85
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY CASE model WHEN 'mdl-alpha' THEN 0 WHEN 'mdl-beta' THEN 1 ELSE 2 END, model) = 1
