-- Daily KPIs per hotel: valid current stays of that hotel's rooms over their nights.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1
), valid AS (
  SELECT r.hotel_code, s.room_id, s.rate_per_night, s.checkin_date, s.checkout_date
  FROM stays s JOIN rooms r ON r.id = s.room_id
  WHERE s.status IS NOT NULL AND s.status NOT IN ('cancelled', 'no_show')
), days AS (
  SELECT CAST(d AS DATE) AS kpi_date FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
), h AS (SELECT hotel_code, count(*) AS total_rooms FROM rooms GROUP BY hotel_code),
per_day AS (
  SELECT v.hotel_code, d.kpi_date, count(DISTINCT v.room_id) AS occ, CAST(sum(v.rate_per_night) * 100 AS HUGEINT) AS rev
  FROM days d JOIN valid v ON v.checkin_date <= d.kpi_date AND d.kpi_date < v.checkout_date
  GROUP BY 1, 2
)
SELECT h.hotel_code, d.kpi_date, h.total_rooms, CAST(coalesce(p.occ, 0) AS BIGINT) AS occupied_rooms,
       CAST((sign((coalesce(p.occ, 0) * 10000) * (h.total_rooms)) * ((2 * abs(coalesce(p.occ, 0) * 10000) + abs(h.total_rooms)) // (2 * abs(h.total_rooms))) / 1) AS DOUBLE) / 100 AS occupancy_rate,
       CASE WHEN coalesce(p.occ, 0) = 0 THEN 0.0 ELSE CAST((sign((p.rev) * (p.occ)) * ((2 * abs(p.rev) + abs(p.occ)) // (2 * abs(p.occ))) / 1) AS DOUBLE) / 100 END AS adr,
       CAST((sign((coalesce(p.rev, 0)) * (h.total_rooms)) * ((2 * abs(coalesce(p.rev, 0)) + abs(h.total_rooms)) // (2 * abs(h.total_rooms))) / 1) AS DOUBLE) / 100 AS revpar,
       CAST(coalesce(p.rev, 0) AS DOUBLE) / 100 AS total_revenue
FROM h CROSS JOIN days d LEFT JOIN per_day p ON p.hotel_code = h.hotel_code AND p.kpi_date = d.kpi_date
