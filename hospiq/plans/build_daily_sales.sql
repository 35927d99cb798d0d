-- Daily sales mart: one row per bill id, grouped by UTC sale date and service type.
WITH b AS (SELECT DISTINCT ON (id) * FROM sales_tickets)
SELECT CAST(timezone('UTC', sale_datetime) AS DATE) AS sale_date,
       service_type,
       count(*) AS total_tickets,
       CAST(sum(coalesce(covers, 0)) AS BIGINT) AS total_covers,
       CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
       sign(sum(total_amount)) * CAST((2 * abs(CAST(sum(total_amount) * 100 AS HUGEINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_ticket
FROM b GROUP BY 1, 2
