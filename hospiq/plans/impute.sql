-- Lead attributes with NULLs filled: 'unknown', project 0, or the exact median budget.
WITH m AS (SELECT median(CAST(budget_max AS DOUBLE)) AS med FROM leads)
SELECT id AS lead_id, coalesce(interest_level, 'unknown') AS interest_level,
       coalesce(unit_type_interest, 'unknown') AS unit_type_interest, coalesce(project_id, 0) AS project_id,
       coalesce(CAST(budget_max AS DOUBLE), med) AS budget_max
FROM leads CROSS JOIN m
