-- Each room's longest runs of free nights in 2023 and 2024.
WITH stays AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS n FROM reservations)
    WHERE n = 1 AND status IS NOT NULL AND status NOT IN ('cancelled', 'no_show')),
nights AS (SELECT CAST(d AS DATE) AS night FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
free AS (
    SELECT r.id AS room_id, r.hotel_code, r.room_type_id, n.night FROM rooms r CROSS JOIN nights n
    WHERE NOT EXISTS (SELECT 1 FROM stays s
                      WHERE s.room_id = r.id AND s.checkin_date <= n.night AND n.night < s.checkout_date)),
runs AS (SELECT *, night - CAST(row_number() OVER (PARTITION BY room_id ORDER BY night) AS INTEGER) AS run FROM free)
SELECT room_id, hotel_code, room_type_id, min(night) AS free_from, max(night) + 1 AS free_until, count(*) AS nights
FROM runs GROUP BY room_id, hotel_code, room_type_id, run
