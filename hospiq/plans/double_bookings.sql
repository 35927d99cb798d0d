-- Pairs of valid stays that share a room and a night.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1 AND status IS NOT NULL AND status NOT IN ('cancelled', 'no_show')
)
SELECT a.id AS reservation_id, b.id AS other_reservation_id, a.room_id,
       greatest(a.checkin_date, b.checkin_date) AS first_night,
       least(a.checkout_date, b.checkout_date) - greatest(a.checkin_date, b.checkin_date) AS shared_nights
FROM stays a JOIN stays b ON a.room_id = b.room_id AND a.id < b.id
WHERE greatest(a.checkin_date, b.checkin_date) < least(a.checkout_date, b.checkout_date)
