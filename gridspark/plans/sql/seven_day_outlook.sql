WITH s AS (SELECT * FROM {scores} WHERE i < 7),
b AS (SELECT series_id, date, best_source, best_score FROM {best})
SELECT s.series_id, s.date, demand_mw, lower_bound, upper_bound, confidence, historical_avg, temperature, humidity, wind_speed,
  weather_condition, b.best_source, b.best_score
FROM s JOIN b USING (series_id, date)
