-- Bill subtotal, 13 % tax and total recomputed from the bill's lines.
WITH b AS (SELECT DISTINCT ON (id) * FROM sales_tickets),
l AS (SELECT DISTINCT ON (id) * FROM ticket_lines),
s AS (SELECT ticket_id, sum(unit_price * quantity) AS sub FROM l WHERE ticket_id IS NOT NULL GROUP BY 1),
x AS (SELECT b.id, CAST(coalesce(s.sub, 0) * 100 AS HUGEINT) AS sub_c, b.subtotal,
             CAST(coalesce(b.tip_amount, 0) * 100 AS HUGEINT) AS tip_c
      FROM b LEFT JOIN s ON s.ticket_id = b.id)
SELECT id, CAST(sub_c AS DECIMAL(18, 2)) / 100 AS subtotal,
       CAST((sign((sub_c * 13) * (100)) * ((2 * abs(sub_c * 13) + abs(100)) // (2 * abs(100))) / 1) AS DECIMAL(18, 2)) / 100 AS tax_amount,
       CAST(sub_c + (sign((sub_c * 13) * (100)) * ((2 * abs(sub_c * 13) + abs(100)) // (2 * abs(100))) / 1) + tip_c AS DECIMAL(18, 2)) / 100 AS total_amount,
       CAST(sub_c AS DECIMAL(18, 2)) / 100 = subtotal AS matches_till
FROM x
