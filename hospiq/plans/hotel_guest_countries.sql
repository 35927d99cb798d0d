-- Top 20 guest countries (as stored) by valid current stays arriving in 2024.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1
), g AS (
  SELECT c.country_code, count(*) AS n, CAST(sum(s.total_amount) * 100 AS HUGEINT) AS rev,
         CAST(sum(s.rate_per_night) * 100 AS HUGEINT) AS rate
  FROM stays s JOIN guests c ON c.id = s.guest_id
  WHERE s.status IS NOT NULL AND s.status NOT IN ('cancelled', 'no_show')
    AND s.checkin_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY 1
)
SELECT country_code, n AS total_reservations, CAST(rev AS DOUBLE) / 100 AS total_revenue,
       CAST((sign((rate) * (n)) * ((2 * abs(rate) + abs(n)) // (2 * abs(n))) / 1) AS DOUBLE) / 100 AS avg_rate
FROM g ORDER BY n DESC, country_code LIMIT 20
