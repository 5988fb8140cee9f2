SELECT obs_id, source, percentage FROM (SELECT obs_id, solar, wind, hydro, thermal, renewable FROM {mix})
UNPIVOT (percentage FOR source IN (solar, wind, hydro, thermal, renewable))
