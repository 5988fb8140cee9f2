WITH d AS (SELECT site_id, ts, demand_mw, CASE WHEN NOT is_filled THEN demand_mw END AS measured_mw FROM {site_demand}),
t AS (SELECT *, median(measured_mw) OVER (PARTITION BY site_id ORDER BY ts RANGE BETWEEN INTERVAL 84 HOURS PRECEDING AND INTERVAL 84 HOURS FOLLOWING) AS trend FROM d),
s AS (SELECT site_id, isodow(ts) AS dow, hour(ts) AS hour, median(measured_mw - trend) AS seasonal FROM t GROUP BY ALL),
e AS (SELECT t.site_id, ts, demand_mw, measured_mw, trend + seasonal AS expected_mw
      FROM t JOIN s ON t.site_id = s.site_id AND isodow(ts) = s.dow AND hour(ts) = s.hour),
q AS (SELECT site_id, quantile_cont(measured_mw - expected_mw, 0.25) AS q1, quantile_cont(measured_mw - expected_mw, 0.75) AS q3 FROM e GROUP BY 1),
r AS (SELECT e.*, CASE WHEN measured_mw IS NULL THEN 'missing'
        WHEN measured_mw - expected_mw < q1 - 3 * (q3 - q1) OR measured_mw - expected_mw > q3 + 3 * (q3 - q1) THEN 'anomaly' ELSE 'measured' END AS status
      FROM e JOIN q USING (site_id))
SELECT site_id, ts, measured_mw, expected_mw, status,
  CASE WHEN status = 'measured' THEN measured_mw ELSE coalesce(expected_mw, demand_mw) END AS demand_mw
FROM r
