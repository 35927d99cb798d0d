-- Current state of each stay: the row with the greatest updated_at.
SELECT id, reservation_code, status, checkin_date, checkout_date, rate_per_night, total_amount,
       timezone('UTC', updated_at) AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations)
WHERE rn = 1
