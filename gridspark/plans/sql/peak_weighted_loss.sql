SELECT series_id, model, count(*) AS n,
  sum(CASE WHEN hour(target_ts) BETWEEN 7 AND 9 OR hour(target_ts) BETWEEN 17 AND 21 THEN 2.0 ELSE 1.0 END * (y - p) * (y - p))
  / sum(CASE WHEN hour(target_ts) BETWEEN 7 AND 9 OR hour(target_ts) BETWEEN 17 AND 21 THEN 2.0 ELSE 1.0 END) AS loss
FROM {pairs} GROUP BY 1, 2
