-- Last 30 days before 2025-01-01 against the 30 before, one row per KPI.
WITH kpis AS (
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
)
, c AS (SELECT kpi_date, CAST(round(occupancy_rate * 100) AS HUGEINT) AS o, CAST(round(adr * 100) AS HUGEINT) AS a,
               CAST(round(revpar * 100) AS HUGEINT) AS r, CAST(round(total_revenue * 100) AS HUGEINT) AS t,
               kpi_date BETWEEN DATE '2024-12-02' AND DATE '2024-12-31' AS cur,
               kpi_date BETWEEN DATE '2024-11-02' AND DATE '2024-12-01' AS prev
        FROM kpis),
w AS (SELECT count(*) FILTER (WHERE cur) AS cn, count(*) FILTER (WHERE prev) AS pn,
             sum(o) FILTER (WHERE cur) AS co, sum(o) FILTER (WHERE prev) AS po,
             sum(a) FILTER (WHERE cur) AS ca, sum(a) FILTER (WHERE prev) AS pa,
             sum(r) FILTER (WHERE cur) AS cr, sum(r) FILTER (WHERE prev) AS pr,
             sum(t) FILTER (WHERE cur) AS ct, sum(t) FILTER (WHERE prev) AS pt FROM c),
k AS (
  SELECT 'occupancy' AS kpi, '%' AS unit, co AS cs, cn AS cd, po AS ps, pn AS pd, cn FROM w UNION ALL
  SELECT 'adr', 'USD', ca, cn, pa, pn, cn FROM w UNION ALL
  SELECT 'revpar', 'USD', cr, cn, pr, pn, cn FROM w UNION ALL
  SELECT 'revenue', 'USD', ct, 1, pt, 1, cn FROM w
)
SELECT kpi,
       CASE WHEN cn = 0 THEN 0.0 ELSE CAST((sign((cs) * (cd)) * ((2 * abs(cs) + abs(cd)) // (2 * abs(cd))) / 1) AS DOUBLE) / 100 END AS value, unit,
       CASE WHEN cn > 0 AND ps * pd > 0 THEN CAST((sign(((cs * pd - ps * cd) * 1000) * (ps * cd)) * ((2 * abs((cs * pd - ps * cd) * 1000) + abs(ps * cd)) // (2 * abs(ps * cd))) / 1) AS DOUBLE) / 10 END
         AS delta_pct
FROM k
