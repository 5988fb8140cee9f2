SELECT entity_code, date, series, generation_twh FROM {generation_latest}
WHERE NOT is_aggregate_series AND series IN ('Coal', 'Solar', 'Wind', 'Hydro', 'Nuclear', 'Gas')
  AND date >= (SELECT min(date) FROM generation_monthly)
