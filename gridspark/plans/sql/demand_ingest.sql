SELECT * FROM {demand_ingest}
