-- Every item with a category, inactive ones too, with its margin (NULL as 0).
SELECT id, category_id, name, sale_price, cost_price,
       coalesce(CASE WHEN sale_price = 0 THEN NULL
            ELSE CAST(round(CAST((sale_price - cost_price) AS DECIMAL(38, 10)) * 100 / CAST(sale_price AS DECIMAL(38, 10)), 2) AS DOUBLE)
       END, 0.0) AS margin_pct, service_type, active
FROM menu_items WHERE category_id IS NOT NULL
