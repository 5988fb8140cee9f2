SELECT f.series_id, f.ts, f.demand_mw
FROM {flag_outliers} f JOIN {demand_ingest} d ON f.series_id = d.series_id AND f.ts = d.ts
WHERE NOT f.is_outlier AND NOT d.is_filled
