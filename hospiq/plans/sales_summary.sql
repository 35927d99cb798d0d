-- Last 30 days before 2025-01-01 against the 30 before: totals and revenue change.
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
, c AS (SELECT CAST(round(total_revenue * 100) AS HUGEINT) AS r, total_tickets, total_covers,
               CAST(round(avg_ticket * 100) AS HUGEINT) AS a,
               sale_date BETWEEN DATE '2024-12-02' AND DATE '2024-12-31' AS cur,
               sale_date BETWEEN DATE '2024-11-02' AND DATE '2024-12-01' AS prev FROM sales),
w AS (SELECT coalesce(sum(r) FILTER (WHERE cur), 0) AS cr, sum(r) FILTER (WHERE prev) AS pr,
             coalesce(sum(total_tickets) FILTER (WHERE cur), 0) AS t, coalesce(sum(total_covers) FILTER (WHERE cur), 0) AS cv,
             sum(a) FILTER (WHERE cur) AS sa, count(*) FILTER (WHERE cur) AS n FROM c)
SELECT CAST(cr AS DOUBLE) / 100 AS total_revenue, CAST(t AS BIGINT) AS total_tickets, CAST(cv AS BIGINT) AS total_covers,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST((sign((sa) * (n)) * ((2 * abs(sa) + abs(n)) // (2 * abs(n))) / 1) AS DOUBLE) / 100 END AS avg_ticket,
       CASE WHEN pr > 0 THEN CAST((sign(((cr - pr) * 1000) * (pr)) * ((2 * abs((cr - pr) * 1000) + abs(pr)) // (2 * abs(pr))) / 1) AS DOUBLE) / 10 END AS revenue_vs_prev_period_pct
FROM w
