-- Calendar-rule revenue per service for the 14 days after the last sale date.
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
, s AS (SELECT DISTINCT service_type FROM sales),
f AS (SELECT max(sale_date) AS last FROM sales),
g AS (SELECT s.service_type, CAST(f.last + INTERVAL (i) DAY AS DATE) AS forecast_date
      FROM s CROSS JOIN f CROSS JOIN range(1, 15) r(i))
SELECT service_type, forecast_date,
       CAST(CAST(CASE service_type WHEN 'breakfast' THEN 800 WHEN 'lunch' THEN 1200 WHEN 'dinner' THEN 2500
                                   WHEN 'bar' THEN 600 WHEN 'room_service' THEN 400 ELSE 500 END AS DECIMAL(12, 2))
            * CASE WHEN dayofweek(forecast_date) IN (0, 6) THEN 1.3 ELSE 1 END
            * CASE WHEN month(forecast_date) IN (12, 1, 2) THEN 1.2 ELSE 1 END AS DOUBLE) AS predicted_revenue
FROM g
