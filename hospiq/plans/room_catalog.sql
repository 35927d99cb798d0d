-- Rooms with a known room type and the type's details.
SELECT r.id, r.room_number, r.floor, r.status, t.code AS type_code, t.name AS type_name, t.capacity, t.base_rate
FROM rooms r JOIN room_types t ON t.id = r.room_type_id
