WITH h AS (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM {typical_hours}),
peak AS (
  SELECT month, series_id, ts, demand_mw FROM h
  QUALIFY row_number() OVER (PARTITION BY month, series_id ORDER BY demand_mw DESC, ts) = 1
)
SELECT p.month, p.series_id, s.ts AS system_peak_ts, s.demand_mw AS system_peak_mw, p.ts AS site_peak_ts, p.demand_mw AS site_peak_mw,
  h.demand_mw AS coincident_mw,
  CASE WHEN p.demand_mw > 0 THEN h.demand_mw / p.demand_mw END AS coincidence,
  CASE WHEN s.demand_mw > 0 THEN 100 * h.demand_mw / s.demand_mw END AS share_pct
FROM peak p JOIN peak s ON s.month = p.month AND s.series_id = 'SYSTEM-TOTAL'
LEFT JOIN h ON h.series_id = p.series_id AND h.ts = s.ts
WHERE p.series_id <> 'SYSTEM-TOTAL'
