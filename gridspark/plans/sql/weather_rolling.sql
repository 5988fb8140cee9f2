WITH w AS (
  SELECT site_id, ts, CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m,
    CASE WHEN isnan(relative_humidity) THEN NULL ELSE relative_humidity END AS relative_humidity,
    CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END AS wind_speed_10m
  FROM {weather_hours})
SELECT site_id, ts,
  avg(temperature_2m) OVER f3 AS temperature_2m_ma_3d,
  stddev_samp(temperature_2m) OVER f3 AS temperature_2m_std_3d,
  avg(temperature_2m) OVER f7 AS temperature_2m_ma_7d,
  stddev_samp(temperature_2m) OVER f7 AS temperature_2m_std_7d,
  avg(temperature_2m) OVER f14 AS temperature_2m_ma_14d,
  stddev_samp(temperature_2m) OVER f14 AS temperature_2m_std_14d,
  avg(temperature_2m) OVER f30 AS temperature_2m_ma_30d,
  stddev_samp(temperature_2m) OVER f30 AS temperature_2m_std_30d,
  avg(relative_humidity) OVER f3 AS relative_humidity_ma_3d,
  stddev_samp(relative_humidity) OVER f3 AS relative_humidity_std_3d,
  avg(relative_humidity) OVER f7 AS relative_humidity_ma_7d,
  stddev_samp(relative_humidity) OVER f7 AS relative_humidity_std_7d,
  avg(relative_humidity) OVER f14 AS relative_humidity_ma_14d,
  stddev_samp(relative_humidity) OVER f14 AS relative_humidity_std_14d,
  avg(relative_humidity) OVER f30 AS relative_humidity_ma_30d,
  stddev_samp(relative_humidity) OVER f30 AS relative_humidity_std_30d,
  avg(wind_speed_10m) OVER f3 AS wind_speed_10m_ma_3d,
  stddev_samp(wind_speed_10m) OVER f3 AS wind_speed_10m_std_3d,
  avg(wind_speed_10m) OVER f7 AS wind_speed_10m_ma_7d,
  stddev_samp(wind_speed_10m) OVER f7 AS wind_speed_10m_std_7d,
  avg(wind_speed_10m) OVER f14 AS wind_speed_10m_ma_14d,
  stddev_samp(wind_speed_10m) OVER f14 AS wind_speed_10m_std_14d,
  avg(wind_speed_10m) OVER f30 AS wind_speed_10m_ma_30d,
  stddev_samp(wind_speed_10m) OVER f30 AS wind_speed_10m_std_30d
FROM w WINDOW f3 AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), f7 AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), f14 AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), f30 AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
