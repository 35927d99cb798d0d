-- Gross margin percent of each menu item, NULL for a zero sale price.
SELECT id, name, service_type, sale_price, cost_price,
       CASE WHEN sale_price = 0 THEN NULL
            ELSE CAST(round(CAST((sale_price - cost_price) AS DECIMAL(38, 10)) * 100 / CAST(sale_price AS DECIMAL(38, 10)), 2) AS DOUBLE)
       END AS margin_pct
FROM menu_items
