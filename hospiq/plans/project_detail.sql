-- Project 1 with its planned units and counted units by status.
SELECT p.id, p.name, p.total_units AS planned_units, count(u.id) AS total_units,
       count(u.id) FILTER (WHERE u.status = 'sold') AS sold, count(u.id) FILTER (WHERE u.status = 'reserved') AS reserved,
       count(u.id) FILTER (WHERE u.status = 'available') AS available
FROM projects p LEFT JOIN units u ON u.project_id = p.id WHERE p.id = 1
GROUP BY p.id, p.name, p.total_units
