WITH h AS (
  SELECT t.*, is_holiday AS hol, is_festival_season AS fest, isodow(t.ts) AS wd, hour(t.ts) AS hr, month(t.ts) AS mon
  FROM {typical_hours} t JOIN {holiday_features} f ON t.series_id = f.series_id AND t.ts = f.ts
), m AS (
  SELECT h.series_id, 'holiday' AS day_type, h.ts, any_value(h.demand_mw) AS v, avg(o.demand_mw) AS matched
  FROM h JOIN h o ON o.series_id = h.series_id AND o.wd = h.wd AND o.hr = h.hr AND o.mon = h.mon AND o.hol = 0
  WHERE h.hol = 1 GROUP BY ALL
  UNION ALL
  SELECT h.series_id, 'festival_season', h.ts, any_value(h.demand_mw), avg(o.demand_mw)
  FROM h JOIN h o ON o.series_id = h.series_id AND o.wd = h.wd AND o.hr = h.hr AND o.hol = 0 AND o.fest = 0
  WHERE h.fest = 1 AND h.hol = 0 GROUP BY ALL
)
SELECT series_id, day_type, count(*) AS n_hours, avg(v) AS mean_mw, avg(matched) AS matched_mw, avg(v) - avg(matched) AS effect_mw,
  CASE WHEN avg(matched) <> 0 THEN 100 * (avg(v) - avg(matched)) / avg(matched) END AS effect_pct
FROM m GROUP BY 1, 2
