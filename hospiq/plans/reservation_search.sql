-- Newest 100 current stays arriving in June 2024 via 'ota' for guests from 'BO'.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1
)
SELECT s.id, s.reservation_code, g.first_name || ' ' || g.last_name AS guest_name, g.country_code, t.name AS room_type,
       s.checkin_date, s.checkout_date, CAST(s.checkout_date - s.checkin_date AS INTEGER) AS nights, s.channel,
       s.trip_purpose, s.rate_per_night, s.total_amount, s.status, s.adults, s.children
FROM stays s JOIN guests g ON g.id = s.guest_id
LEFT JOIN rooms r ON r.id = s.room_id LEFT JOIN room_types t ON t.id = r.room_type_id
WHERE s.checkin_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND s.channel = 'ota' AND g.country_code = 'BO'
ORDER BY s.checkin_date DESC, s.id LIMIT 100
