SELECT entity_code, date, generation_twh AS demand_twh, generation_twh * 1000000 / 730 AS demand_mw
FROM (SELECT *, row_number() OVER (PARTITION BY entity_code, date ORDER BY published_at DESC) AS rn
      FROM generation_monthly WHERE series = 'Demand')
WHERE rn = 1
