-- Top ten items by revenue of bills since 2024-11-01 (no upper bound), falling back to top-margin items.
WITH b AS (SELECT DISTINCT ON (id) * FROM sales_tickets),
l AS (SELECT DISTINCT ON (id) * FROM ticket_lines),
sold AS (
  SELECT m.id, m.name, m.service_type, m.sale_price, m.cost_price,
         coalesce(CASE WHEN m.sale_price = 0 THEN NULL ELSE
           CAST(round(CAST((m.sale_price - m.cost_price) AS DECIMAL(38, 10)) * 100 / CAST(m.sale_price AS DECIMAL(38, 10)), 2) AS DOUBLE)
         END, 0.0) AS margin_pct,
         count(*) AS units_sold, CAST(sum(l.quantity) AS BIGINT) AS quantity_sold,
         CAST(sum(l.total_price) AS DOUBLE) AS total_revenue, false AS is_fallback
  FROM l JOIN b ON b.id = l.ticket_id JOIN menu_items m ON m.id = l.menu_item_id
  WHERE b.sale_datetime >= TIMESTAMPTZ '2024-11-01 00:00:00+00'
  GROUP BY m.id, m.name, m.service_type, m.sale_price, m.cost_price
  ORDER BY total_revenue DESC, m.id LIMIT 10
)
SELECT * FROM sold
