-- Current stays per trimmed, lower-cased channel and check-in month, with cancelled and no-show shares.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1 AND checkin_date IS NOT NULL
), g AS (
  SELECT lower(trim(channel)) AS channel, CAST(date_trunc('month', checkin_date) AS DATE) AS month_start,
         count(*) AS stays, count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
         count(*) FILTER (WHERE status = 'no_show') AS no_shows,
         count(*) FILTER (WHERE status IN ('cancelled', 'no_show')) AS lost
  FROM stays GROUP BY 1, 2
)
SELECT channel, month_start, stays, cancelled, no_shows,
       CAST((2 * lost * 1000 + stays) // (2 * stays) AS DOUBLE) / 10 AS lost_pct
FROM g
