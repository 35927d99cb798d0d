-- Interaction counts and whole days from the lead's UTC creation date to 2025-01-01.
WITH i AS (SELECT DISTINCT ON (id) * FROM interactions),
s AS (SELECT lead_id, count(*) AS n, count(*) FILTER (WHERE interaction_type = 'showroom_visit') AS v
      FROM i WHERE lead_id IS NOT NULL GROUP BY lead_id)
SELECT l.id AS lead_id, coalesce(s.n, 0) AS interactions_count, coalesce(s.v, 0) AS visits_count,
       CAST(DATE '2025-01-01' - CAST(timezone('UTC', l.created_at) AS DATE) AS INTEGER) AS days_in_funnel,
       CASE WHEN l.status = 'converted' THEN 1 ELSE 0 END AS converted
FROM leads l LEFT JOIN s ON s.lead_id = l.id
