-- Weekly-naive revenue forecast per service: RMSE, MAE and R².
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
, l AS (SELECT service_type, total_revenue AS y,
               lag(total_revenue, 7) OVER (PARTITION BY service_type ORDER BY sale_date) AS yhat FROM sales),
r AS (SELECT * FROM l WHERE yhat IS NOT NULL)
SELECT service_type, count(*) AS n, sqrt(avg((y - yhat) * (y - yhat))) AS rmse, avg(abs(y - yhat)) AS mae,
       CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - yhat) * (y - yhat)) / (var_pop(y) * count(*)) END AS r2
FROM r GROUP BY service_type
