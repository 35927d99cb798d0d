-- Interaction count, last contact, project name and whole days back from the newest lead's creation.
WITH i AS (SELECT DISTINCT ON (id) * FROM interactions),
s AS (SELECT lead_id, count(*) AS n, max(interaction_date) AS last_at FROM i WHERE lead_id IS NOT NULL GROUP BY lead_id),
r AS (SELECT max(created_at) AS r FROM leads)
SELECT l.id AS lead_id, coalesce(s.n, 0) AS interaction_count, timezone('UTC', s.last_at) AS last_interaction_at, p.name AS project_name,
       CAST(floor((epoch_us(r.r) - epoch_us(l.created_at)) / 86400000000) AS BIGINT) AS days_since_created,
       CAST(floor((epoch_us(r.r) - epoch_us(coalesce(s.last_at, l.created_at))) / 86400000000) AS BIGINT)
         AS days_since_contact
FROM leads l LEFT JOIN s ON s.lead_id = l.id LEFT JOIN projects p ON p.id = l.project_id CROSS JOIN r
