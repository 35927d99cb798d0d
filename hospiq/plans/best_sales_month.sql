-- All-history revenue, tickets, revenue per ticket and the best month.
WITH sales AS (
WITH b AS (SELECT DISTINCT ON (id) * FROM sales_tickets)
SELECT CAST(timezone('UTC', sale_datetime) AS DATE) AS sale_date,
       service_type,
       count(*) AS total_tickets,
       CAST(sum(coalesce(covers, 0)) AS BIGINT) AS total_covers,
       CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
       sign(sum(total_amount)) * CAST((2 * abs(CAST(sum(total_amount) * 100 AS HUGEINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_ticket
FROM b GROUP BY 1, 2
)
, m AS (SELECT strftime(sale_date, '%Y-%m') AS month, sum(CAST(round(total_revenue * 100) AS HUGEINT)) AS r,
               sum(total_tickets) AS t FROM sales GROUP BY 1),
b AS (SELECT month, r FROM m ORDER BY r DESC, month LIMIT 1)
SELECT CAST(sum(m.r) AS DOUBLE) / 100 AS total_revenue, CAST(sum(m.t) AS BIGINT) AS total_tickets,
       CASE WHEN sum(m.t) = 0 THEN NULL ELSE CAST((sign((sum(m.r)) * (sum(m.t))) * ((2 * abs(sum(m.r)) + abs(sum(m.t))) // (2 * abs(sum(m.t)))) / 1) AS DOUBLE) / 100 END AS revenue_per_ticket,
       (SELECT month FROM b) AS best_month, (SELECT CAST(r AS DOUBLE) / 100 FROM b) AS best_month_revenue
FROM m
