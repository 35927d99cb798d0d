-- The ten active items with the highest margin, with zero sales.
WITH m AS (
  SELECT id, name, service_type, sale_price, cost_price,
         CASE WHEN sale_price = 0 THEN NULL ELSE
           CAST(round(CAST((sale_price - cost_price) AS DECIMAL(38, 10)) * 100 / CAST(sale_price AS DECIMAL(38, 10)), 2) AS DOUBLE)
         END AS margin_pct
  FROM menu_items WHERE active
)
SELECT id, name, service_type, sale_price, cost_price, margin_pct, CAST(0 AS BIGINT) AS units_sold,
       CAST(0 AS BIGINT) AS quantity_sold, 0.0 AS total_revenue, true AS is_fallback
FROM m ORDER BY margin_pct DESC NULLS LAST, id LIMIT 10
