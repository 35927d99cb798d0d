-- Sales of 2024-12-31 per service with each service's share of the day.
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
, c AS (SELECT service_type, total_tickets, total_covers, total_revenue, avg_ticket,
               CAST(round(total_revenue * 100) AS HUGEINT) AS r
        FROM sales WHERE sale_date = DATE '2024-12-31'),
t AS (SELECT sum(r) AS day_r FROM c)
SELECT service_type, total_tickets, total_covers, total_revenue, coalesce(avg_ticket, 0.0) AS avg_ticket,
       CASE WHEN day_r = 0 THEN NULL ELSE CAST((sign((r * 1000) * (day_r)) * ((2 * abs(r * 1000) + abs(day_r)) // (2 * abs(day_r))) / 1) AS DOUBLE) / 10 END AS revenue_share_pct,
       CAST(day_r AS DOUBLE) / 100 AS day_total_revenue
FROM c CROSS JOIN t
