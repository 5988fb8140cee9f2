SELECT series_id, date, source, CAST(score AS DOUBLE) AS score
FROM (SELECT series_id, date, Solar, Wind, Hydro, Thermal, Nuclear FROM {scores})
UNPIVOT (score FOR source IN (Solar, Wind, Hydro, Thermal, Nuclear))
