SELECT site_id, lat, lon,
  coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false) AS is_valid,
  CAST(round_even(lon / 15, 0) AS INTEGER) AS utc_offset_hours,
  CASE WHEN lon IS NULL THEN NULL
       ELSE 'UTC' || CASE WHEN round_even(lon / 15, 0) >= 0 THEN '+' ELSE '' END || CAST(CAST(round_even(lon / 15, 0) AS INTEGER) AS VARCHAR) END AS timezone
FROM grid_sites
