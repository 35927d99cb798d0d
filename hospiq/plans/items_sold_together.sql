-- Pairs of menu items on the same bill, with their lift.
WITH sold AS (
    SELECT DISTINCT ticket_id, menu_item_id AS item FROM ticket_lines
    WHERE quantity > 0 AND ticket_id IS NOT NULL AND menu_item_id IS NOT NULL),
alone AS (SELECT item, count(*) AS bills FROM sold GROUP BY item),
pairs AS (SELECT a.item, b.item AS other, count(*) AS bills
          FROM sold a JOIN sold b ON a.ticket_id = b.ticket_id AND a.item < b.item GROUP BY a.item, b.item)
SELECT p.item AS item_id, p.other AS other_item_id, m.name AS item_name, o.name AS other_item_name,
       p.bills AS bills_together,
       CAST(p.bills AS DOUBLE) * (SELECT count(DISTINCT ticket_id) FROM sold) / (x.bills * y.bills) AS lift
FROM pairs p JOIN alone x ON x.item = p.item JOIN alone y ON y.item = p.other
LEFT JOIN menu_items m ON m.id = p.item LEFT JOIN menu_items o ON o.id = p.other
