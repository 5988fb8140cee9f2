"""Jobs of (spark, data_dir) that read the landed tables and compose operators."""
