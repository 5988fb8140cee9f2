-- Shares are rounded to 2 dp half to even on the exact binary value (an error-free product
-- x * 100 = p + err decides values that look like ties), as Python's round does.
WITH w AS (
  SELECT obs_id, site_id, ts,
    coalesce(CASE WHEN isnan(cloud_cover) THEN NULL ELSE cloud_cover END, 50) AS cc,
    coalesce(CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END, 5) AS v
  FROM {weather_hours}
), r AS (
  SELECT *,
    CASE WHEN hour(ts) BETWEEN 6 AND 18
         THEN least(40, 25 * greatest(0, 1 - cc / 100) * (1 + 0.3 * sin(2 * pi() * (month(ts) - 3) / 12)) * 0.85)
         ELSE 0 END AS solar,
    least(35, 0.4 * CASE WHEN v < 3 THEN greatest(0, 5 * v) WHEN v <= 12 THEN least(35, 15 + 2 * (v - 3))
                         ELSE greatest(0, 35 - 3 * (v - 12)) END) AS wind,
    least(50, 75 * 0.5 * 0.9) AS hydro
  FROM w
), t AS (SELECT *, greatest(20, 100 - solar - wind - hydro) AS thermal FROM r),
s AS (
  SELECT obs_id, site_id, ts, solar * 100 / (solar + wind + hydro + thermal) AS s, wind * 100 / (solar + wind + hydro + thermal) AS wi,
    hydro * 100 / (solar + wind + hydro + thermal) AS h, thermal * 100 / (solar + wind + hydro + thermal) AS th
  FROM t
)
SELECT obs_id, site_id, ts,
  (CASE WHEN ((s) * 100.0) - floor(((s) * 100.0)) = 0.5 AND (((((s) * 134217729.0) - (((s) * 134217729.0) - (s))) * 100.0 - ((s) * 100.0)) + ((s) - (((s) * 134217729.0) - (((s) * 134217729.0) - (s)))) * 100.0) > 0 THEN floor(((s) * 100.0)) + 1 WHEN ((s) * 100.0) - floor(((s) * 100.0)) = 0.5 AND (((((s) * 134217729.0) - (((s) * 134217729.0) - (s))) * 100.0 - ((s) * 100.0)) + ((s) - (((s) * 134217729.0) - (((s) * 134217729.0) - (s)))) * 100.0) < 0 THEN floor(((s) * 100.0)) ELSE round_even(((s) * 100.0), 0) END / 100.0) AS solar,
  (CASE WHEN ((wi) * 100.0) - floor(((wi) * 100.0)) = 0.5 AND (((((wi) * 134217729.0) - (((wi) * 134217729.0) - (wi))) * 100.0 - ((wi) * 100.0)) + ((wi) - (((wi) * 134217729.0) - (((wi) * 134217729.0) - (wi)))) * 100.0) > 0 THEN floor(((wi) * 100.0)) + 1 WHEN ((wi) * 100.0) - floor(((wi) * 100.0)) = 0.5 AND (((((wi) * 134217729.0) - (((wi) * 134217729.0) - (wi))) * 100.0 - ((wi) * 100.0)) + ((wi) - (((wi) * 134217729.0) - (((wi) * 134217729.0) - (wi)))) * 100.0) < 0 THEN floor(((wi) * 100.0)) ELSE round_even(((wi) * 100.0), 0) END / 100.0) AS wind,
  (CASE WHEN ((h) * 100.0) - floor(((h) * 100.0)) = 0.5 AND (((((h) * 134217729.0) - (((h) * 134217729.0) - (h))) * 100.0 - ((h) * 100.0)) + ((h) - (((h) * 134217729.0) - (((h) * 134217729.0) - (h)))) * 100.0) > 0 THEN floor(((h) * 100.0)) + 1 WHEN ((h) * 100.0) - floor(((h) * 100.0)) = 0.5 AND (((((h) * 134217729.0) - (((h) * 134217729.0) - (h))) * 100.0 - ((h) * 100.0)) + ((h) - (((h) * 134217729.0) - (((h) * 134217729.0) - (h)))) * 100.0) < 0 THEN floor(((h) * 100.0)) ELSE round_even(((h) * 100.0), 0) END / 100.0) AS hydro,
  (CASE WHEN ((th) * 100.0) - floor(((th) * 100.0)) = 0.5 AND (((((th) * 134217729.0) - (((th) * 134217729.0) - (th))) * 100.0 - ((th) * 100.0)) + ((th) - (((th) * 134217729.0) - (((th) * 134217729.0) - (th)))) * 100.0) > 0 THEN floor(((th) * 100.0)) + 1 WHEN ((th) * 100.0) - floor(((th) * 100.0)) = 0.5 AND (((((th) * 134217729.0) - (((th) * 134217729.0) - (th))) * 100.0 - ((th) * 100.0)) + ((th) - (((th) * 134217729.0) - (((th) * 134217729.0) - (th)))) * 100.0) < 0 THEN floor(((th) * 100.0)) ELSE round_even(((th) * 100.0), 0) END / 100.0) AS thermal,
  (CASE WHEN ((s + wi + h) * 100.0) - floor(((s + wi + h) * 100.0)) = 0.5 AND (((((s + wi + h) * 134217729.0) - (((s + wi + h) * 134217729.0) - (s + wi + h))) * 100.0 - ((s + wi + h) * 100.0)) + ((s + wi + h) - (((s + wi + h) * 134217729.0) - (((s + wi + h) * 134217729.0) - (s + wi + h)))) * 100.0) > 0 THEN floor(((s + wi + h) * 100.0)) + 1 WHEN ((s + wi + h) * 100.0) - floor(((s + wi + h) * 100.0)) = 0.5 AND (((((s + wi + h) * 134217729.0) - (((s + wi + h) * 134217729.0) - (s + wi + h))) * 100.0 - ((s + wi + h) * 100.0)) + ((s + wi + h) - (((s + wi + h) * 134217729.0) - (((s + wi + h) * 134217729.0) - (s + wi + h)))) * 100.0) < 0 THEN floor(((s + wi + h) * 100.0)) ELSE round_even(((s + wi + h) * 100.0), 0) END / 100.0) AS renewable
FROM s
