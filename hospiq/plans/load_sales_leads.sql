-- Stored leads (required fields, known project) with their stored interactions' count and last date.
WITH l AS (SELECT * FROM leads WHERE id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
             AND source_channel IS NOT NULL AND (project_id IS NULL OR project_id IN (SELECT id FROM projects))),
i AS (SELECT DISTINCT ON (id) * FROM interactions),
si AS (SELECT * FROM i WHERE id IS NOT NULL AND interaction_type IS NOT NULL AND interaction_date IS NOT NULL
         AND (lead_id IS NULL OR lead_id IN (SELECT id FROM l))),
s AS (SELECT lead_id, count(*) AS n, max(interaction_date) AS last_at FROM si WHERE lead_id IS NOT NULL GROUP BY 1)
SELECT l.id, lower(trim(l.source_channel)) AS source_channel, l.status, l.project_id,
       coalesce(s.n, 0) AS n_interactions, timezone('UTC', s.last_at) AS last_interaction_at
FROM l LEFT JOIN s ON s.lead_id = l.id
