SELECT series_id, isodow(ts) - 1 AS day_of_week,
  avg(CASE WHEN hour(ts) = 0 THEN demand_mw END) AS hour_0,
  avg(CASE WHEN hour(ts) = 1 THEN demand_mw END) AS hour_1,
  avg(CASE WHEN hour(ts) = 2 THEN demand_mw END) AS hour_2,
  avg(CASE WHEN hour(ts) = 3 THEN demand_mw END) AS hour_3,
  avg(CASE WHEN hour(ts) = 4 THEN demand_mw END) AS hour_4,
  avg(CASE WHEN hour(ts) = 5 THEN demand_mw END) AS hour_5,
  avg(CASE WHEN hour(ts) = 6 THEN demand_mw END) AS hour_6,
  avg(CASE WHEN hour(ts) = 7 THEN demand_mw END) AS hour_7,
  avg(CASE WHEN hour(ts) = 8 THEN demand_mw END) AS hour_8,
  avg(CASE WHEN hour(ts) = 9 THEN demand_mw END) AS hour_9,
  avg(CASE WHEN hour(ts) = 10 THEN demand_mw END) AS hour_10,
  avg(CASE WHEN hour(ts) = 11 THEN demand_mw END) AS hour_11,
  avg(CASE WHEN hour(ts) = 12 THEN demand_mw END) AS hour_12,
  avg(CASE WHEN hour(ts) = 13 THEN demand_mw END) AS hour_13,
  avg(CASE WHEN hour(ts) = 14 THEN demand_mw END) AS hour_14,
  avg(CASE WHEN hour(ts) = 15 THEN demand_mw END) AS hour_15,
  avg(CASE WHEN hour(ts) = 16 THEN demand_mw END) AS hour_16,
  avg(CASE WHEN hour(ts) = 17 THEN demand_mw END) AS hour_17,
  avg(CASE WHEN hour(ts) = 18 THEN demand_mw END) AS hour_18,
  avg(CASE WHEN hour(ts) = 19 THEN demand_mw END) AS hour_19,
  avg(CASE WHEN hour(ts) = 20 THEN demand_mw END) AS hour_20,
  avg(CASE WHEN hour(ts) = 21 THEN demand_mw END) AS hour_21,
  avg(CASE WHEN hour(ts) = 22 THEN demand_mw END) AS hour_22,
  avg(CASE WHEN hour(ts) = 23 THEN demand_mw END) AS hour_23
FROM {demand_ingest} GROUP BY 1, 2
