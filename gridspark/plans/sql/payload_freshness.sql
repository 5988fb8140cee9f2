WITH p AS (
  SELECT *, (epoch(fetched_at) - epoch(CAST(request_end AS TIMESTAMP))) / 3600 AS lag,
    row_number() OVER (PARTITION BY feed, site_id, entity_code, request_start, request_end) > 1 AS again
  FROM landed_payloads
)
SELECT feed, site_id, entity_code, count(*) AS fetches, avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours,
  count(*) FILTER (again) / count(*) AS refetch_share, max(fetched_at) AS last_fetched_at
FROM p GROUP BY 1, 2, 3
