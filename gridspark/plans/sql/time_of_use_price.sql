WITH u AS (SELECT DISTINCT ON (usage_id) * FROM account_usage ORDER BY usage_id),
j AS (
  SELECT u.*, CASE lower(a.customer_type) WHEN 'residential' THEN 8.5 WHEN 'commercial' THEN 12.0
                   WHEN 'industrial' THEN 7.5 ELSE 8.5 END AS base
  FROM u JOIN accounts a USING (account_id)
)
SELECT usage_id, account_id, ts, kwh,
  CASE WHEN hour(ts) BETWEEN 7 AND 10 OR hour(ts) BETWEEN 18 AND 21 THEN base * 1.5 ELSE base END AS price_per_kwh,
  kwh * CASE WHEN hour(ts) BETWEEN 7 AND 10 OR hour(ts) BETWEEN 18 AND 21 THEN base * 1.5 ELSE base END AS cost
FROM j
