-- Units per existing project, unit type and status with mean price and area.
SELECT p.id AS project_id, p.name AS project_name, p.city, u.unit_type, u.status, count(*) AS unit_count,
       CAST((sign((CAST(sum(u.list_price) * 100 AS HUGEINT)) * (count(*))) * ((2 * abs(CAST(sum(u.list_price) * 100 AS HUGEINT)) + abs(count(*))) // (2 * abs(count(*)))) / 1) AS DOUBLE) / 100 AS avg_price,
       CAST((sign((CAST(sum(u.area_sqm) * 100 AS HUGEINT)) * (count(*) * 10)) * ((2 * abs(CAST(sum(u.area_sqm) * 100 AS HUGEINT)) + abs(count(*) * 10)) // (2 * abs(count(*) * 10))) / 1) AS DOUBLE) / 10 AS avg_area_sqm
FROM units u JOIN projects p ON p.id = u.project_id
GROUP BY p.id, p.name, p.city, u.unit_type, u.status
