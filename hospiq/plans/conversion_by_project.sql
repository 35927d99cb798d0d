-- Converted share of leads per project name, and overall over all leads.
SELECT p.name AS project_name, false AS is_overall, count(*) AS leads,
       count(*) FILTER (WHERE l.status = 'converted') AS converted,
       CAST(count(*) FILTER (WHERE l.status = 'converted') AS DOUBLE) / count(*) AS conversion_share
FROM leads l JOIN projects p ON p.id = l.project_id
GROUP BY p.name
UNION ALL
SELECT NULL, true, count(*), count(*) FILTER (WHERE status = 'converted'),
       CAST(count(*) FILTER (WHERE status = 'converted') AS DOUBLE) / count(*)
FROM leads
