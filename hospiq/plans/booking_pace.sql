-- Bookings for each night as known at midnight 90, 60, 30, 14, 7 and 0 days before it.
WITH grid AS (
    SELECT CAST(d AS DATE) AS stay_date, b AS days_before
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d), unnest([90, 60, 30, 14, 7, 0]) u(b)),
changes AS (SELECT DISTINCT id, timezone('UTC', updated_at) AS updated_at, status, checkin_date, checkout_date, rate_per_night
            FROM reservations),
known AS (
    SELECT g.stay_date, g.days_before, c.*,
           row_number() OVER (PARTITION BY g.stay_date, g.days_before, c.id ORDER BY c.updated_at DESC) AS n
    FROM grid g JOIN changes c ON c.updated_at <= CAST(g.stay_date - g.days_before AS TIMESTAMP)),
booked AS (
    SELECT stay_date, days_before, count(*) AS room_nights, sum(rate_per_night) AS revenue FROM known
    WHERE n = 1 AND status IS NOT NULL AND status NOT IN ('cancelled', 'no_show')
      AND checkin_date <= stay_date AND stay_date < checkout_date
    GROUP BY stay_date, days_before),
full_grid AS (SELECT g.*, coalesce(b.room_nights, 0) AS room_nights, coalesce(b.revenue, 0) AS revenue
              FROM grid g LEFT JOIN booked b USING (stay_date, days_before))
SELECT f.stay_date, f.days_before, f.room_nights, f.revenue, y.room_nights AS room_nights_last_year
FROM full_grid f LEFT JOIN full_grid y ON y.stay_date = f.stay_date - 365 AND y.days_before = f.days_before
