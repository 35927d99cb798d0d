-- Mean 2024 revenue and covers per weekday over day-and-service rows.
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
, c AS (SELECT sale_date, total_covers, CAST(round(total_revenue * 100) AS HUGEINT) AS r
        FROM sales WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT dayname(sale_date) AS day_name, CAST(dayofweek(sale_date) AS INTEGER) AS dow,
       CAST((sign((sum(r)) * (count(*))) * ((2 * abs(sum(r)) + abs(count(*))) // (2 * abs(count(*)))) / 1) AS DOUBLE) / 100 AS avg_revenue,
       CAST((sign((sum(total_covers) * 10) * (count(*))) * ((2 * abs(sum(total_covers) * 10) + abs(count(*))) // (2 * abs(count(*)))) / 1) AS DOUBLE) / 10 AS avg_covers
FROM c GROUP BY 1, 2
