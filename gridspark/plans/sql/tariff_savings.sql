WITH u AS (SELECT DISTINCT ON (usage_id) * FROM account_usage ORDER BY usage_id),
d AS (SELECT account_id, CAST(ts AS DATE) AS d, coalesce(sum(kwh), 0) AS total FROM u GROUP BY 1, 2)
SELECT account_id, count(*) AS days, avg(total) AS mean_daily_kwh, avg(total) * 365 * 0.05 AS annual_saving FROM d GROUP BY 1
