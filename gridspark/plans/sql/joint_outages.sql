WITH o AS (SELECT entity_code, ts, site_id FROM {site_demand} JOIN grid_sites USING (site_id) WHERE is_filled AND entity_code IS NOT NULL),
h AS (SELECT entity_code, ts, count(*) AS n FROM o GROUP BY 1, 2 HAVING count(*) >= 2),
b AS (SELECT *, CASE WHEN lag(ts) OVER w = ts - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts FROM h WINDOW w AS (PARTITION BY entity_code ORDER BY ts)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY entity_code ORDER BY ts) AS run FROM b)
SELECT entity_code, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT ts) AS hours, count(DISTINCT site_id) AS sites,
  max(n) AS most_sites_out, count(*) AS lost_site_hours
FROM r JOIN o USING (entity_code, ts) GROUP BY entity_code, run
