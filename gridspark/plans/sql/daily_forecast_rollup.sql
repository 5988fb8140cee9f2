WITH f AS (
  SELECT *, min(target_ts) OVER (PARTITION BY series_id, model, issued_at) AS start FROM submitted_forecasts
), d AS (
  SELECT series_id, model, issued_at, CAST(floor((epoch_us(target_ts) - epoch_us(start)) / 3600000000.0 / 24) AS INTEGER) AS day_index,
    avg(predicted_mw) AS m
  FROM f GROUP BY 1, 2, 3, 4
), issues AS (SELECT DISTINCT series_id, model, issued_at FROM submitted_forecasts),
grid AS (SELECT issues.*, CAST(k AS INTEGER) AS day_index FROM issues, range(2) t(k)),
hist AS (
  SELECT i.series_id, i.issued_at, avg(di.demand_mw) AS h
  FROM (SELECT DISTINCT series_id, issued_at FROM issues) i JOIN {demand_ingest} di ON di.series_id = i.series_id AND di.ts < i.issued_at
  GROUP BY 1, 2
), j AS (
  SELECT g.*, CAST(trunc(coalesce(d.m, hist.h)) AS BIGINT) AS demand_mw
  FROM grid g LEFT JOIN d USING (series_id, model, issued_at, day_index) LEFT JOIN hist USING (series_id, issued_at)
)
SELECT series_id, model, issued_at, day_index, demand_mw, CAST(trunc(demand_mw * 1.05) AS BIGINT) AS upper_bound,
  CAST(trunc(demand_mw * 0.95) AS BIGINT) AS lower_bound, 95 AS confidence
FROM j
