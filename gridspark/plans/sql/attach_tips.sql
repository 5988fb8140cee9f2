SELECT account_id, CASE WHEN lower(appliance) IN ('ac', 'refrigerator', 'water_heater', 'ev') THEN lower(appliance) END AS appliance_tip,
  'summer' AS season_tip
FROM accounts
