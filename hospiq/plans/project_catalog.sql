-- Every project with its location, type, planned size, status and dates.
SELECT id, name, city, zone, project_type, total_units, status, start_date, delivery_date FROM projects
