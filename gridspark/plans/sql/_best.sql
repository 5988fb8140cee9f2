WITH s AS (SELECT * FROM {scores}),
long AS (
  SELECT s.series_id, s.date, t.idx, t.source,
    CAST(CASE t.idx WHEN 0 THEN Solar WHEN 1 THEN Wind WHEN 2 THEN Hydro WHEN 3 THEN Thermal ELSE Nuclear END AS DOUBLE) AS score
  FROM s, (VALUES (0, 'Solar'), (1, 'Wind'), (2, 'Hydro'), (3, 'Thermal'), (4, 'Nuclear')) t(idx, source)
)
SELECT series_id, date, first(source ORDER BY score DESC, idx) AS best_source, max(score) AS best_score,
  list(source ORDER BY round_even(score, 0) DESC, idx) AS ranking
FROM long GROUP BY 1, 2
