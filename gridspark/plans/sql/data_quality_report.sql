WITH vw AS (SELECT site_id, score AS weather_score, status AS weather_status FROM {validate_weather}),
vd AS (SELECT series_id AS site_id, score AS demand_score, status AS demand_status FROM {validate_demand}),
wo AS (SELECT DISTINCT ON (obs_id) site_id, ts FROM site_weather ORDER BY obs_id),
cw AS (SELECT site_id, count(*) / (floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 3600000000.0) + 1) AS weather_completeness
       FROM wo GROUP BY 1),
cd AS (SELECT series_id AS site_id, completeness AS demand_completeness FROM {check_completeness}),
sc AS (SELECT series_id AS site_id, status AS seasonal_status FROM {seasonal_consistency}),
ids AS (SELECT site_id FROM vw UNION SELECT series_id FROM demand_readings)
SELECT ids.site_id, coalesce(weather_score, 0) AS weather_score, coalesce(weather_status, 'FAIL') AS weather_status,
  coalesce(demand_score, 0) AS demand_score, coalesce(demand_status, 'FAIL') AS demand_status,
  coalesce(weather_completeness, 0) AS weather_completeness, coalesce(demand_completeness, 0) AS demand_completeness,
  coalesce(seasonal_status, 'UNKNOWN') AS seasonal_status,
  (coalesce(weather_score, 0) + coalesce(demand_score, 0) + 100 * coalesce(weather_completeness, 0)
   + 100 * coalesce(demand_completeness, 0)) / 4 AS overall_score
FROM ids LEFT JOIN vw USING (site_id) LEFT JOIN vd USING (site_id) LEFT JOIN cw USING (site_id)
  LEFT JOIN cd USING (site_id) LEFT JOIN sc USING (site_id)
