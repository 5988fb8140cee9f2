SELECT series_id, model, hour(target_ts) AS hour, count(*) AS n,
  100 * avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape
FROM {pairs} GROUP BY 1, 2, 3
