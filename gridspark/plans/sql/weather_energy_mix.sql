SELECT * FROM {mix}
