SELECT * FROM {forecast_metrics}
