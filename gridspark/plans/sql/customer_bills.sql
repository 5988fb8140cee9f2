WITH u AS (SELECT DISTINCT ON (usage_id) * FROM account_usage ORDER BY usage_id),
m AS (
  SELECT account_id, date_trunc('hour', ts) AS ts, sum(CASE WHEN isnan(kwh) THEN NULL ELSE kwh END) AS v FROM u GROUP BY 1, 2
), spine AS (
  SELECT account_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM m GROUP BY 1
), by_hour AS (SELECT account_id, hour(ts) AS hr, avg(v) AS v FROM m GROUP BY 1, 2),
overall AS (SELECT account_id, avg(v) AS v FROM m GROUP BY 1),
h AS (
  SELECT s.account_id, s.ts, m.v IS NULL AS estimated, coalesce(m.v, b.v, o.v) AS kwh,
    CASE lower(a.customer_type) WHEN 'commercial' THEN 12.0 WHEN 'industrial' THEN 7.5 ELSE 8.5 END AS base,
    CASE WHEN hour(s.ts) BETWEEN 7 AND 10 OR hour(s.ts) BETWEEN 18 AND 21 THEN 1.5
         WHEN hour(s.ts) >= 22 OR hour(s.ts) <= 6 THEN 0.7 ELSE 1.0 END AS factor
  FROM spine s JOIN accounts a ON a.account_id = s.account_id LEFT JOIN m ON m.account_id = s.account_id AND m.ts = s.ts
  LEFT JOIN by_hour b ON b.account_id = s.account_id AND b.hr = hour(s.ts) JOIN overall o ON o.account_id = s.account_id
), t AS (
  SELECT account_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS hours, count(*) FILTER (estimated) AS estimated_hours,
    CAST(sum(kwh) AS DOUBLE) AS kwh, CAST(sum(kwh * base * factor) AS DOUBLE) AS time_of_use_cost, CAST(sum(kwh * base) AS DOUBLE) AS flat_cost
  FROM h WHERE kwh IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN flat_cost - time_of_use_cost >= 0.005 THEN 'time_of_use' ELSE 'flat' END AS cheaper_tariff FROM t
