WITH a AS (SELECT max(CAST(ts AS DATE)) AS as_of FROM demand_readings),
d AS (SELECT * FROM {demand_ingest}),
b AS (
  SELECT series_id, avg(demand_mw) AS b FROM (
    SELECT d.series_id, d.demand_mw, row_number() OVER (PARTITION BY d.series_id ORDER BY d.ts DESC) AS rn
    FROM d, a WHERE d.ts < CAST(a.as_of + INTERVAL 1 DAY AS TIMESTAMP)
  ) WHERE rn <= 7 GROUP BY 1
), p AS (
  SELECT site_id AS series_id, temp_coef, humid_coef, wind_coef, coalesce(base_temp, 25) AS bt, coalesce(temp_range, 10) AS tr,
    coalesce(base_humidity, 55) AS bh, coalesce(base_wind, 10) AS bw
  FROM grid_sites WHERE temp_coef IS NOT NULL AND humid_coef IS NOT NULL AND wind_coef IS NOT NULL
), g AS (
  SELECT b.series_id, b.b, p.*, i, CAST(a.as_of + INTERVAL (i + 1) DAY AS DATE) AS date
  FROM b JOIN p USING (series_id), a, range(30) t(i)
), w AS (
  SELECT *, round_even(bt + tr * sin((month(date) - 3) * pi() / 6), 1) AS temperature,
    CAST(least(100, greatest(20, round_even(bh + CASE WHEN month(date) BETWEEN 5 AND 8 THEN 20 ELSE 0 END, 0))) AS INTEGER) AS humidity,
    round_even(bw, 1) AS wind_speed
  FROM g
), f AS (
  SELECT *, CAST(greatest(500, round_even(b * CASE WHEN isodow(date) >= 6 THEN 0.88 ELSE 1.0 END
      + (temperature - 25) * temp_coef / 10 + (humidity - 60) * humid_coef / 10 - wind_speed * wind_coef / 10, 0)) AS BIGINT) AS demand_mw,
    CAST(CASE WHEN i = 0 THEN 0.08 WHEN i = 1 THEN 0.12 ELSE 0.15 END AS DOUBLE) AS band
  FROM w
)
SELECT series_id, date, demand_mw, CAST(trunc(demand_mw * (1 - band)) AS BIGINT) AS lower_bound,
  CAST(trunc(demand_mw * (1 + band)) AS BIGINT) AS upper_bound,
  CASE WHEN i = 0 THEN 92 WHEN i = 1 THEN 88 ELSE 85 END AS confidence, CAST(trunc(b) AS BIGINT) AS historical_avg,
  temperature, humidity, wind_speed,
  CASE WHEN wind_speed > 30 THEN 'stormy' WHEN humidity > 80 AND wind_speed > 15 THEN 'rainy' WHEN humidity > 75 THEN 'cloudy'
       WHEN wind_speed > 20 THEN 'windy' ELSE 'sunny' END AS weather_condition, i
FROM f
