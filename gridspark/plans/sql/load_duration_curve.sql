SELECT series_id, strftime(ts, '%Y-%m') AS month,
  row_number() OVER (PARTITION BY series_id, strftime(ts, '%Y-%m') ORDER BY round(demand_mw, 6) DESC, ts) AS rank, ts, demand_mw,
  100.0 * cume_dist() OVER (PARTITION BY series_id, strftime(ts, '%Y-%m') ORDER BY round(demand_mw, 6) DESC) AS exceedance_pct
FROM {demand_ingest}
