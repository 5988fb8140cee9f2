SELECT payload_id, site_id, fetched_at, temperature, humidity, wind_speed, weather_condition FROM {current_weather}
