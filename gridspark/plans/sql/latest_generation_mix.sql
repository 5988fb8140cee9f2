WITH g AS (SELECT * FROM {generation_latest}),
l AS (SELECT entity_code, max(date) AS date FROM g GROUP BY 1),
k AS (SELECT g.* FROM g JOIN l USING (entity_code, date) WHERE NOT is_aggregate_series)
SELECT entity_code, date, series, share_of_generation_pct,
  CASE WHEN share_of_generation_pct IS NOT NULL THEN row_number() OVER (
    PARTITION BY entity_code, share_of_generation_pct IS NULL ORDER BY share_of_generation_pct DESC, series) END AS rank
FROM k
