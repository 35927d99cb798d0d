-- First row per reservation code in (updated_at, id) order; rows without a code all kept.
WITH r AS (SELECT id, reservation_code, guest_id, room_id, checkin_date, checkout_date, status, rate_per_night,
                  total_amount, updated_at FROM reservations),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reservation_code ORDER BY updated_at NULLS LAST, id) AS rn
                     FROM r WHERE reservation_code IS NOT NULL) WHERE rn = 1)
SELECT id, reservation_code, guest_id, room_id, checkin_date, checkout_date, status, rate_per_night, total_amount,
       timezone('UTC', updated_at) AS updated_at
FROM k
UNION ALL
SELECT DISTINCT id, reservation_code, guest_id, room_id, checkin_date, checkout_date, status, rate_per_night, total_amount,
       timezone('UTC', updated_at) AS updated_at
FROM r WHERE reservation_code IS NULL
