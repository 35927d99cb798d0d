-- Leads per status with percent of all and whole percent of the largest status.
WITH g AS (SELECT status, count(*) AS leads FROM leads GROUP BY status),
t AS (SELECT sum(leads) AS total, max(leads) AS largest FROM g)
SELECT status, leads,
       CAST((sign((leads * 1000) * (total)) * ((2 * abs(leads * 1000) + abs(total)) // (2 * abs(total))) / 1) AS DOUBLE) / 10 AS pct_of_all,
       CAST((sign((leads * 100) * (largest)) * ((2 * abs(leads * 100) + abs(largest)) // (2 * abs(largest))) / 1) AS INTEGER) AS pct_of_largest
FROM g CROSS JOIN t
