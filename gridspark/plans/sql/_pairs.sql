SELECT f.series_id, f.model, f.target_ts, d.demand_mw AS y, f.predicted_mw AS p
FROM {latest_issue} f
JOIN (SELECT * FROM {demand_ingest} WHERE NOT is_filled) d ON d.series_id = f.series_id AND d.ts = f.target_ts
WHERE f.predicted_mw IS NOT NULL
