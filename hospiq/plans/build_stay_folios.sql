-- Each valid stay with the restaurant bills charged to its room.
WITH stays AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS n FROM reservations)
    WHERE n = 1 AND status IS NOT NULL AND status NOT IN ('cancelled', 'no_show')),
charges AS (
    SELECT DISTINCT id, guest_id, total_amount, CAST(sale_datetime AT TIME ZONE 'UTC' AS DATE) AS day
    FROM sales_tickets WHERE lower(trim(payment_method)) = 'room_charge'),
placed AS (
    SELECT c.id, c.total_amount, s.id AS stay_id,
           row_number() OVER (PARTITION BY c.id ORDER BY s.checkin_date DESC, s.id) AS n
    FROM charges c JOIN stays s ON s.guest_id = c.guest_id AND c.day BETWEEN s.checkin_date AND s.checkout_date),
per_stay AS (SELECT stay_id, count(*) AS charges, sum(total_amount) AS charged FROM placed WHERE n = 1 GROUP BY stay_id)
SELECT s.id, s.guest_id, s.checkin_date, s.checkout_date, s.total_amount AS room_amount,
       coalesce(p.charges, 0) AS charges, coalesce(p.charged, 0) AS charged_amount,
       s.total_amount + coalesce(p.charged, 0) AS folio_total
FROM stays s LEFT JOIN per_stay p ON p.stay_id = s.id
