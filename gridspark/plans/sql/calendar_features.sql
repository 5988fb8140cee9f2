SELECT series_id, ts, demand_mw, hour(ts) AS hour, isodow(ts) - 1 AS day_of_week, day(ts) AS day_of_month,
  month(ts) AS month, dayofyear(ts) AS day_of_year, week(ts) AS week_of_year,
  (isodow(ts) - 1 >= 5)::INT AS is_weekend,
  (hour(ts) BETWEEN 7 AND 9 OR hour(ts) BETWEEN 17 AND 21)::INT AS is_peak_hour,
  (hour(ts) >= 22 OR hour(ts) <= 5)::INT AS is_night
FROM {demand_ingest}
