-- Rooms per room type by current status, types without rooms included.
SELECT t.id AS room_type_id, t.code, t.name, t.base_rate,
       count(r.id) AS total_rooms,
       count(r.id) FILTER (WHERE r.status = 'available') AS available,
       count(r.id) FILTER (WHERE r.status = 'occupied') AS occupied
FROM room_types t LEFT JOIN rooms r ON r.room_type_id = t.id
GROUP BY t.id, t.code, t.name, t.base_rate
