WITH h AS (SELECT * FROM {site_demand}),
d AS (SELECT site_id, ts::DATE AS day, list(demand_mw ORDER BY ts) AS load, NOT arg_max(is_filled, ts) AS measured FROM h GROUP BY 1, 2 HAVING count(*) = 24),
p AS (SELECT a.site_id, a.day, j.day AS past, n.load AS next_load,
        row_number() OVER (PARTITION BY a.site_id, a.day ORDER BY list_distance(a.load, j.load), j.day DESC) AS place
      FROM d a JOIN d j ON a.site_id = j.site_id AND j.day < a.day JOIN d n ON n.site_id = j.site_id AND n.day = j.day + 1 WHERE a.measured),
k AS (SELECT site_id, day, list(past ORDER BY place) AS similar_days, list(next_load ORDER BY place) AS loads FROM p WHERE place <= 5 GROUP BY 1, 2 HAVING count(*) = 5),
f AS (SELECT site_id, day + INTERVAL 1 DAY + INTERVAL 1 HOUR * i AS ts, similar_days, list_median(list_transform(loads, lambda l: l[i + 1])) AS predicted_mw
      FROM k, range(24) r(i))
SELECT f.site_id, f.ts, similar_days, predicted_mw, CASE WHEN NOT is_filled THEN demand_mw END AS actual_mw
FROM f LEFT JOIN h ON f.site_id = h.site_id AND f.ts = h.ts
