WITH g AS (SELECT * FROM generation_monthly WHERE generation_twh IS NOT NULL AND NOT isnan(generation_twh)
           QUALIFY row_number() OVER (PARTITION BY entity_code, date, series ORDER BY published_at DESC) = 1),
b AS (SELECT entity_code, date, sum(generation_twh) FILTER (NOT is_aggregate_series) AS fuels_twh,
        max(generation_twh) FILTER (series = 'Total generation') AS generation_twh, max(generation_twh) FILTER (series = 'Net Imports') AS net_imports_twh,
        max(generation_twh) FILTER (series = 'Demand') AS demand_twh FROM g GROUP BY 1, 2),
m AS (SELECT entity_code, date_trunc('month', ts)::DATE AS month, sum(demand_mw) / 1e6 AS metered_twh
      FROM {repaired_demand} JOIN grid_sites USING (site_id) GROUP BY 1, 2)
SELECT b.*, round(generation_twh - fuels_twh, 6) AS fuel_gap_twh, round(generation_twh + net_imports_twh - demand_twh, 6) AS supply_gap_twh,
  metered_twh, CASE WHEN demand_twh > 0 THEN 100 * metered_twh / demand_twh END AS metered_pct
FROM b LEFT JOIN m ON b.entity_code = m.entity_code AND date_trunc('month', b.date) = m.month
