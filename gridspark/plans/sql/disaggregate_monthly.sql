WITH m AS (
  SELECT entity_code, date, generation_twh AS twh FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_code, date ORDER BY published_at DESC) AS rn
    FROM generation_monthly WHERE series = 'Demand' AND generation_twh IS NOT NULL
  ) WHERE rn = 1
), shape AS (
  SELECT h, s / avg(s) OVER () AS p FROM (
    SELECT h, 0.5 + 0.3 * (exp(-((h - 9) * (h - 9)) / 50.0) + exp(-((h - 19) * (h - 19)) / 50.0)) AS s
    FROM range(24) t(h))
), hours AS (
  SELECT entity_code, twh, day(last_day(date)) AS days,
    unnest(generate_series(CAST(date AS TIMESTAMP), CAST(last_day(date) AS TIMESTAMP) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS ts
  FROM m
)
SELECT entity_code, ts, twh * 1000000 * p / (24.0 * days) AS demand_mw FROM hours JOIN shape ON shape.h = hour(ts)
