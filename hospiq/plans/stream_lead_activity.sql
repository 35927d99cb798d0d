-- Contact counts and first and last contact per lead, one row per interaction id.
WITH i AS (SELECT DISTINCT ON (id) * FROM interactions)
SELECT lead_id, count(*) AS n_interactions, count(*) FILTER (WHERE interaction_type = 'showroom_visit') AS n_visits,
       timezone('UTC', min(interaction_date)) AS first_interaction_at,
       timezone('UTC', max(interaction_date)) AS last_interaction_at
FROM i WHERE lead_id IS NOT NULL GROUP BY lead_id
