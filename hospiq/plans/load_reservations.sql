-- Stored stays: newest version per id that passes the required-field, date, reference and code rules.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn
                            FROM reservations) WHERE rn = 1),
owners AS (SELECT reservation_code, min(id) AS owner FROM cur WHERE reservation_code IS NOT NULL GROUP BY 1)
SELECT c.id, c.reservation_code, c.guest_id, c.room_id, c.checkin_date, c.checkout_date,
       CAST(c.checkout_date - c.checkin_date AS INTEGER) AS nights, c.adults, c.children, lower(trim(c.channel)) AS channel,
       c.trip_purpose, c.rate_per_night, c.total_amount, c.status, c.special_requests,
       timezone('UTC', c.created_at) AS created_at, timezone('UTC', c.updated_at) AS updated_at
FROM cur c JOIN owners o ON o.reservation_code = c.reservation_code
WHERE c.id IS NOT NULL AND c.checkin_date IS NOT NULL AND c.checkout_date IS NOT NULL AND c.adults IS NOT NULL
  AND c.channel IS NOT NULL AND c.rate_per_night IS NOT NULL AND c.total_amount IS NOT NULL
  AND c.checkout_date >= c.checkin_date
  AND (c.guest_id IS NULL OR c.guest_id IN (SELECT id FROM guests))
  AND (c.room_id IS NULL OR c.room_id IN (SELECT id FROM rooms))
  AND c.id = o.owner
