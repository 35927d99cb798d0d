-- Daily KPI mart: valid current stays spread over their nights, 2023-01-01 .. 2024-12-31.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1
), valid AS (
  SELECT room_id, rate_per_night, checkin_date, checkout_date FROM stays
  WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'no_show') AND room_id IS NOT NULL
), days AS (
  SELECT CAST(d AS DATE) AS kpi_date FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
), per_day AS (
  SELECT d.kpi_date, count(DISTINCT v.room_id) AS occ, CAST(sum(v.rate_per_night) * 100 AS HUGEINT) AS rev_cents
  FROM days d JOIN valid v ON v.checkin_date <= d.kpi_date AND d.kpi_date < v.checkout_date
  GROUP BY d.kpi_date
), r AS (SELECT count(*) AS total_rooms FROM rooms)
SELECT d.kpi_date,
       r.total_rooms,
       CAST(coalesce(p.occ, 0) AS BIGINT) AS occupied_rooms,
       CAST((2 * coalesce(p.occ, 0) * 10000 + r.total_rooms) // (2 * r.total_rooms) AS DOUBLE) / 100 AS occupancy_rate,
       CASE WHEN coalesce(p.occ, 0) = 0 THEN 0.0
            ELSE sign(p.rev_cents) * CAST((2 * abs(p.rev_cents) + p.occ) // (2 * p.occ) AS DOUBLE) / 100 END AS adr,
       sign(coalesce(p.rev_cents, 0)) * CAST((2 * abs(coalesce(p.rev_cents, 0)) + r.total_rooms) // (2 * r.total_rooms) AS DOUBLE) / 100
         AS revpar,
       CAST(coalesce(p.rev_cents, 0) AS DOUBLE) / 100 AS total_revenue
FROM days d CROSS JOIN r LEFT JOIN per_day p ON p.kpi_date = d.kpi_date
