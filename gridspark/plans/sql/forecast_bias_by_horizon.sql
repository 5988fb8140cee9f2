SELECT f.series_id, f.model, CAST(floor((epoch_us(f.target_ts) - epoch_us(f.issued_at)) / 3600000000.0) AS INTEGER) AS lead_hours,
  count(*) AS n, avg(d.demand_mw - f.predicted_mw) AS bias_mw, avg(abs(d.demand_mw - f.predicted_mw)) AS mae_mw
FROM submitted_forecasts f JOIN (SELECT * FROM {demand_ingest} WHERE NOT is_filled) d ON d.series_id = f.series_id AND d.ts = f.target_ts
WHERE f.predicted_mw IS NOT NULL
GROUP BY 1, 2, 3
