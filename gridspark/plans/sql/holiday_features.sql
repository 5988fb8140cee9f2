SELECT series_id, ts,
  (strftime(ts, '%m-%d') IN ('01-01', '01-14', '01-26', '03-08', '04-02', '04-10', '04-14', '05-01', '08-15', '08-19',
                             '09-17', '10-02', '10-20', '11-01', '12-25'))::INT AS is_holiday,
  (month(ts) IN (10, 11, 12, 1))::INT AS is_festival_season
FROM {demand_ingest}
