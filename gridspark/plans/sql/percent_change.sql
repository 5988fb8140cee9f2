SELECT entity_code, series, date, generation_twh, previous_twh,
  CASE WHEN previous_twh = 0 AND generation_twh IS NOT NULL THEN 0 ELSE (generation_twh - previous_twh) / previous_twh * 100 END AS pct_change
FROM (SELECT *, lag(generation_twh) OVER (PARTITION BY entity_code, series ORDER BY date) AS previous_twh FROM {generation_latest})
