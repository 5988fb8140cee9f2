SELECT series_id, model,
  CASE WHEN month(target_ts) IN (12, 1, 2) THEN 'Winter' WHEN month(target_ts) BETWEEN 3 AND 5 THEN 'Spring'
       WHEN month(target_ts) BETWEEN 6 AND 8 THEN 'Summer' ELSE 'Fall' END AS season,
  count(*) AS n, 100 * avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape
FROM {pairs} GROUP BY 1, 2, 3
