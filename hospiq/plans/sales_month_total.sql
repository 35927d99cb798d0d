-- Totals of January 2024 over all services.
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
, c AS (SELECT * FROM sales WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31')
SELECT DATE '2024-01-01' AS month_start,
       CAST(sum(CAST(round(total_revenue * 100) AS HUGEINT)) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(total_covers) AS BIGINT) AS total_covers,
       CAST((sign((sum(CAST(round(avg_ticket * 100) AS HUGEINT))) * (count(*))) * ((2 * abs(sum(CAST(round(avg_ticket * 100) AS HUGEINT))) + abs(count(*))) // (2 * abs(count(*)))) / 1) AS DOUBLE) / 100 AS avg_ticket
FROM c HAVING count(*) > 0
