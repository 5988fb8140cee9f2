WITH w AS (SELECT obs_id, site_id, ts, temperature_2m AS t, relative_humidity AS rh, wind_speed_10m AS v FROM {weather_obs}),
hi AS (
  SELECT *, -8.78469475556 + 1.61139411 * t + 2.33854883889 * rh - 0.14611605 * t * rh - 0.012308094 * t * t
            - 0.0164248277778 * rh * rh AS short_form,
    pow(3.6 * v, 0.16) AS k
  FROM w
)
SELECT obs_id, site_id, ts,
  CASE WHEN t < 27 THEN t ELSE short_form END AS heat_index,
  CASE WHEN t < 27 THEN t ELSE short_form + 0.002211732 * t * t * rh + 0.00072546 * t * rh * rh
                                 - 0.000003582 * t * t * rh * rh END AS heat_index_full,
  CASE WHEN t > 10 OR v < 1.34 THEN t ELSE 13.12 + 0.6215 * t - 11.37 * k + 0.3965 * t * k END AS wind_chill
FROM hi
