WITH a AS (SELECT max(CAST(ts AS DATE)) AS as_of FROM demand_readings),
g AS (
  SELECT site_id, CAST(d AS DATE) AS date, coalesce(base_temp, 25) AS bt, coalesce(temp_range, 10) AS tr,
    coalesce(base_humidity, 55) AS bh, coalesce(base_wind, 10) AS bw
  FROM grid_sites, a, unnest(generate_series(a.as_of + INTERVAL 1 DAY, a.as_of + INTERVAL 30 DAY, INTERVAL 1 DAY)) t(d)
), w AS (
  SELECT site_id, date, round_even(bt + tr * sin((month(date) - 3) * pi() / 6), 1) AS temperature,
    CAST(least(100, greatest(20, round_even(bh + CASE WHEN month(date) BETWEEN 5 AND 8 THEN 20 ELSE 0 END, 0))) AS INTEGER) AS humidity,
    round_even(bw, 1) AS wind_speed
  FROM g
)
SELECT *, CASE WHEN wind_speed > 30 THEN 'stormy' WHEN humidity > 80 AND wind_speed > 15 THEN 'rainy'
               WHEN humidity > 75 THEN 'cloudy' WHEN wind_speed > 20 THEN 'windy' ELSE 'sunny' END AS weather_condition
FROM w
