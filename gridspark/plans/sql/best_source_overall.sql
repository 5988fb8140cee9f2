WITH c AS (
  SELECT series_id, best_source, count(*) AS n,
    list_position(['Solar', 'Wind', 'Hydro', 'Thermal', 'Nuclear'], best_source) AS o
  FROM {best} GROUP BY 1, 2
)
SELECT series_id, first(best_source ORDER BY n DESC, o) AS best_source, max(n) AS days_won, sum(n) AS days FROM c GROUP BY 1
