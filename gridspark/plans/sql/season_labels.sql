SELECT series_id, ts,
  CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) BETWEEN 3 AND 5 THEN 'Spring'
       WHEN month(ts) BETWEEN 6 AND 9 THEN 'Monsoon' ELSE 'Post-Monsoon' END AS season_pipeline,
  CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) BETWEEN 3 AND 5 THEN 'Summer'
       WHEN month(ts) BETWEEN 6 AND 9 THEN 'Monsoon' ELSE 'Post-Monsoon' END AS season_regional,
  CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) BETWEEN 3 AND 5 THEN 'Spring'
       WHEN month(ts) BETWEEN 6 AND 8 THEN 'Summer' ELSE 'Fall' END AS season_general
FROM {demand_ingest}
