-- Restaurant revenue per service by who pays: guests in the house, other guests, visitors.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1 AND status IS NOT NULL AND status NOT IN ('cancelled', 'no_show')
), b AS (
  SELECT DISTINCT ON (id) *, CAST(sale_datetime AT TIME ZONE 'UTC' AS DATE) AS day FROM sales_tickets
), k AS (
  SELECT b.*, CASE WHEN guest_id IS NULL THEN 'visitor'
                   WHEN EXISTS (SELECT 1 FROM stays s WHERE s.guest_id = b.guest_id
                                AND b.day BETWEEN s.checkin_date AND s.checkout_date) THEN 'in_house'
                   ELSE 'guest' END AS customer_type
  FROM b
), t AS (
  SELECT service_type, customer_type, count(*) AS tickets, coalesce(sum(covers), 0)::BIGINT AS covers,
         CAST(sum(total_amount) * 100 AS HUGEINT) AS cents
  FROM k GROUP BY ALL
), u AS (
  SELECT *, CAST(sum(cents) OVER (PARTITION BY service_type) AS HUGEINT) AS all_cents FROM t
)
SELECT service_type, customer_type, tickets, covers, cents / 100.0 AS revenue,
       ((2 * cents + tickets) // (2 * tickets)) / 100.0 AS avg_ticket,
       CASE WHEN all_cents = 0 THEN 0.0 ELSE ((2000 * cents + all_cents) // (2 * all_cents)) / 10.0 END AS revenue_share_pct
FROM u
