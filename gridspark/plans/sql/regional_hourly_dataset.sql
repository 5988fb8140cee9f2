WITH a AS (SELECT max(ts) - INTERVAL 3 DAY AS hi FROM site_weather),
r AS (SELECT hi - INTERVAL 1000 DAY AS lo, hi FROM a),
h AS (SELECT d.* FROM {disaggregate_monthly} d, r WHERE d.ts BETWEEN r.lo AND r.hi
        AND CAST(date_trunc('month', d.ts) AS TIMESTAMP) BETWEEN r.lo AND r.hi),
w AS (SELECT entity_code, ts, temperature_2m, relative_humidity, wind_speed_10m FROM {weighted_weather})
SELECT h.entity_code, h.ts, h.demand_mw, w.temperature_2m, w.relative_humidity, w.wind_speed_10m
FROM h JOIN w USING (entity_code, ts)
WHERE h.demand_mw IS NOT NULL AND w.temperature_2m IS NOT NULL AND w.relative_humidity IS NOT NULL AND w.wind_speed_10m IS NOT NULL
