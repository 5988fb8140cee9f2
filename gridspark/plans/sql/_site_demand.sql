SELECT series_id AS site_id, ts, demand_mw, is_filled FROM {demand_ingest} WHERE series_id IN (SELECT site_id FROM grid_sites)
