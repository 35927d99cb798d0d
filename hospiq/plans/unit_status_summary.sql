-- Units per existing project by status, with percent sold.
SELECT p.id AS project_id, p.name AS project_name, count(*) AS total,
       count(*) FILTER (WHERE u.status = 'available') AS available,
       count(*) FILTER (WHERE u.status = 'reserved') AS reserved,
       count(*) FILTER (WHERE u.status = 'sold') AS sold,
       CAST((sign((count(*) FILTER (WHERE u.status = 'sold') * 1000) * (count(*))) * ((2 * abs(count(*) FILTER (WHERE u.status = 'sold') * 1000) + abs(count(*))) // (2 * abs(count(*)))) / 1) AS DOUBLE) / 10 AS sold_pct
FROM units u JOIN projects p ON p.id = u.project_id
GROUP BY p.id, p.name
