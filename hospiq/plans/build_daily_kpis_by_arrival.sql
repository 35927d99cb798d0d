-- Older mart rule: every current stay counts on its arrival day, any status.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1
), r AS (SELECT count(*) AS total_rooms FROM rooms),
g AS (SELECT checkin_date AS kpi_date, count(*) AS occ, CAST(sum(rate_per_night) * 100 AS HUGEINT) AS rev
      FROM stays GROUP BY 1)
SELECT g.kpi_date, r.total_rooms, g.occ AS occupied_rooms,
       CAST((sign((g.occ * 10000) * (r.total_rooms)) * ((2 * abs(g.occ * 10000) + abs(r.total_rooms)) // (2 * abs(r.total_rooms))) / 1) AS DOUBLE) / 100 AS occupancy_rate,
       CAST((sign((g.rev) * (g.occ)) * ((2 * abs(g.rev) + abs(g.occ)) // (2 * abs(g.occ))) / 1) AS DOUBLE) / 100 AS adr,
       CAST((sign((g.rev) * (r.total_rooms)) * ((2 * abs(g.rev) + abs(r.total_rooms)) // (2 * abs(r.total_rooms))) / 1) AS DOUBLE) / 100 AS revpar,
       CAST(g.rev AS DOUBLE) / 100 AS total_revenue
FROM g CROSS JOIN r
