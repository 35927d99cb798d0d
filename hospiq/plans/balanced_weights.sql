-- Class-balancing weight n / (classes × class size) for the conversion label.
WITH l AS (SELECT id, CASE WHEN status = 'converted' THEN 1 ELSE 0 END AS converted FROM leads),
c AS (SELECT converted, count(*) AS size FROM l GROUP BY converted),
t AS (SELECT sum(size) AS n, count(*) AS k FROM c)
SELECT l.id AS lead_id, l.converted, CAST(t.n AS DOUBLE) / (t.k * c.size) AS weight
FROM l JOIN c ON c.converted = l.converted CROSS JOIN t
