-- Status changes between consecutive versions of each stay, counted per UTC day of the change.
WITH v AS (SELECT DISTINCT ON (id, updated_at) id, status, updated_at FROM reservations),
s AS (SELECT id, status, updated_at, lag(status) OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST) AS old_status,
             row_number() OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST) AS n FROM v)
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS change_date, old_status, status AS new_status, count(*) AS stays
FROM s WHERE n > 1 AND old_status IS DISTINCT FROM status
GROUP BY 1, 2, 3
