SELECT series_id, strftime(ts, '%Y-%m') AS month, avg(demand_mw) AS avg_demand_mw, count(*) AS hours
FROM {demand_ingest} GROUP BY 1, 2
