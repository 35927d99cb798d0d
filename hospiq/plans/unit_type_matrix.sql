-- Unit counts per unit type by status, plus one overall row.
SELECT unit_type, false AS is_total, count(*) AS total,
       count(*) FILTER (WHERE status = 'sold') AS sold,
       count(*) FILTER (WHERE status = 'reserved') AS reserved,
       count(*) FILTER (WHERE status = 'available') AS available
FROM units GROUP BY unit_type
UNION ALL
SELECT NULL, true, count(*), count(*) FILTER (WHERE status = 'sold'),
       count(*) FILTER (WHERE status = 'reserved'), count(*) FILTER (WHERE status = 'available')
FROM units
