-- Mean margin per category and the plain mean of those means.
WITH m AS (
  SELECT category_id,
         CAST(round(CAST((sale_price - cost_price) AS DECIMAL(38, 10)) * 100 / CAST(sale_price AS DECIMAL(38, 10)), 2) AS DOUBLE)
           AS margin_pct
  FROM menu_items WHERE category_id IS NOT NULL AND sale_price <> 0
), g AS (SELECT category_id, count(*) AS items, avg(margin_pct) AS avg_margin_pct FROM m GROUP BY 1)
SELECT category_id, items, avg_margin_pct, avg(avg_margin_pct) OVER () AS overall_avg_margin_pct FROM g
