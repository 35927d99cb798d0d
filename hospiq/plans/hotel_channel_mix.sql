-- Valid current stays arriving in 2024 per trimmed, lower-cased channel.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1
), g AS (
  SELECT lower(trim(channel)) AS channel, count(*) AS n,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS rev_cents,
         CAST(sum(rate_per_night) * 100 AS HUGEINT) AS rate_cents,
         sum(checkout_date - checkin_date) AS nights
  FROM stays
  WHERE status IS NOT NULL AND status NOT IN ('cancelled', 'no_show')
    AND checkin_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY 1
), t AS (SELECT sum(rev_cents) AS total FROM g)
SELECT channel, n AS reservations,
       CAST(rev_cents AS DOUBLE) / 100 AS total_revenue,
       CASE WHEN t.total > 0 THEN CAST((2 * rev_cents * 1000 + t.total) // (2 * t.total) AS DOUBLE) / 10 ELSE 0.0 END
         AS revenue_share_pct,
       CAST((2 * rate_cents + n) // (2 * n) AS DOUBLE) / 100 AS avg_rate_per_night,
       CAST((2 * nights * 10 + n) // (2 * n) AS DOUBLE) / 10 AS avg_nights
FROM g CROSS JOIN t
