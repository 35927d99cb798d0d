-- Stored bills (required fields, known guest, owner of their number) with stored lines' count and total.
WITH b AS (SELECT DISTINCT ON (id) * FROM sales_tickets),
owners AS (SELECT ticket_number, min(id) AS owner FROM b WHERE ticket_number IS NOT NULL GROUP BY 1),
sb AS (SELECT b.* FROM b JOIN owners o ON o.ticket_number = b.ticket_number AND o.owner = b.id
       WHERE b.id IS NOT NULL AND b.sale_datetime IS NOT NULL AND b.service_type IS NOT NULL AND b.subtotal IS NOT NULL
         AND b.tax_amount IS NOT NULL AND b.total_amount IS NOT NULL
         AND (b.guest_id IS NULL OR b.guest_id IN (SELECT id FROM guests))),
l AS (SELECT DISTINCT ON (id) * FROM ticket_lines),
sl AS (SELECT * FROM l WHERE id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND total_price IS NOT NULL
         AND (ticket_id IS NULL OR ticket_id IN (SELECT id FROM sb))
         AND (menu_item_id IS NULL OR menu_item_id IN (SELECT id FROM menu_items))),
s AS (SELECT ticket_id, count(*) AS n, sum(total_price) AS total FROM sl WHERE ticket_id IS NOT NULL GROUP BY 1)
SELECT sb.id, sb.ticket_number, timezone('UTC', sb.sale_datetime) AS sale_datetime, sb.service_type, sb.table_number, sb.covers, sb.subtotal, sb.tax_amount,
       sb.tip_amount, sb.total_amount, sb.payment_method, sb.guest_id, timezone('UTC', sb.created_at) AS created_at,
       coalesce(s.n, 0) AS line_count, CAST(coalesce(s.total, 0) AS DECIMAL(18, 2)) AS line_total
FROM sb LEFT JOIN s ON s.ticket_id = sb.id
