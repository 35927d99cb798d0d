-- Daily revenue, one column per service, 0.0 where a service has no row.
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
SELECT sale_date,
       coalesce(max(total_revenue) FILTER (WHERE service_type = 'breakfast'), 0.0) AS breakfast,
       coalesce(max(total_revenue) FILTER (WHERE service_type = 'lunch'), 0.0) AS lunch,
       coalesce(max(total_revenue) FILTER (WHERE service_type = 'dinner'), 0.0) AS dinner,
       coalesce(max(total_revenue) FILTER (WHERE service_type = 'bar'), 0.0) AS bar,
       coalesce(max(total_revenue) FILTER (WHERE service_type = 'room_service'), 0.0) AS room_service
FROM sales GROUP BY sale_date
