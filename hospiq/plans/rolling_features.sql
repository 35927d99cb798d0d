-- Seven-row moving means of revenue per service: partial, full and past-only.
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
, w AS (
  SELECT service_type, sale_date, total_revenue,
         avg(total_revenue) OVER (PARTITION BY service_type ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS a,
         count(*) OVER (PARTITION BY service_type ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n,
         avg(total_revenue) OVER (PARTITION BY service_type ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS p,
         count(*) OVER (PARTITION BY service_type ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS pn
  FROM sales
)
SELECT service_type, sale_date, total_revenue, a AS mean_7_partial,
       CASE WHEN n = 7 THEN a END AS mean_7_full, CASE WHEN pn = 7 THEN p END AS mean_7_past
FROM w
