-- Leads that nobody contacted within two days of their creation.
WITH contacts AS (SELECT lead_id, min(interaction_date) AS first_contact_at FROM interactions GROUP BY lead_id)
SELECT l.id AS lead_id, l.assigned_to, timezone('UTC', l.created_at + INTERVAL 48 HOUR) AS due_at,
       timezone('UTC', c.first_contact_at) AS first_contact_at
FROM leads l LEFT JOIN contacts c ON c.lead_id = l.id
WHERE l.created_at IS NOT NULL AND (c.first_contact_at IS NULL OR c.first_contact_at > l.created_at + INTERVAL 48 HOUR)
