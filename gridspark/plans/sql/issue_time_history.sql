WITH i AS (SELECT DISTINCT series_id, issued_at, date_trunc('hour', issued_at) AS h FROM submitted_forecasts),
point AS (
  SELECT i.series_id, i.issued_at, r.ts, CASE WHEN isnan(r.demand_mw) THEN NULL ELSE r.demand_mw END AS v
  FROM i JOIN demand_readings r ON r.series_id = i.series_id AND r.ts >= i.h - INTERVAL 168 HOUR AND r.ts < i.h AND r.received_at <= i.issued_at
  QUALIFY row_number() OVER (PARTITION BY i.series_id, i.issued_at, r.ts ORDER BY r.received_at DESC, r.reading_id DESC) = 1
), known AS (
  SELECT series_id, issued_at, date_trunc('hour', ts) AS ts, avg(v) AS v FROM point WHERE v IS NOT NULL GROUP BY ALL
), final AS (
  SELECT i.series_id, i.issued_at, d.ts, d.demand_mw AS v
  FROM i JOIN {demand_ingest} d ON d.series_id = i.series_id AND NOT d.is_filled AND d.ts >= i.h - INTERVAL 168 HOUR AND d.ts < i.h
), both_ AS (
  SELECT series_id, issued_at, ts, k.v AS known, f.v AS final FROM known k FULL JOIN final f USING (series_id, issued_at, ts)
)
SELECT i.series_id, i.issued_at, count(known) AS known_hours, count(final) AS final_hours,
  count(*) FILTER (known IS NOT NULL AND (final IS NULL OR abs(final - known) > 1e-6 * abs(known))) AS revised_hours,
  max(ts) FILTER (known IS NOT NULL) AS last_known_ts, avg(known) AS known_mean_mw, avg(final) AS final_mean_mw
FROM i LEFT JOIN both_ b ON b.series_id = i.series_id AND b.issued_at = i.issued_at GROUP BY 1, 2
