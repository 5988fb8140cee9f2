SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_code, date, series ORDER BY published_at DESC) AS rn FROM generation_monthly
) WHERE rn = 1
