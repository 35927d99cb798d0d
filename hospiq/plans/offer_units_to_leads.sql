-- Every open lead with its number of fitting available units and the five cheapest.
WITH open_leads AS (
    SELECT id, assigned_to, project_id, lower(trim(unit_type_interest)) AS unit_type, nullif(budget_min, 0) AS least,
           nullif(budget_max, 0) AS most
    FROM leads WHERE status IS NOT NULL AND status NOT IN ('converted', 'lost')),
fitting AS (
    SELECT l.id AS lead_id, u.id AS unit_id, u.list_price
    FROM open_leads l JOIN units u ON u.status = 'available' AND (l.project_id IS NULL OR u.project_id = l.project_id)
        AND (l.unit_type IS NULL OR lower(trim(u.unit_type)) = l.unit_type)
        AND (l.least IS NULL OR u.list_price >= l.least) AND (l.most IS NULL OR u.list_price <= l.most)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY list_price, unit_id) AS n FROM fitting),
per_lead AS (SELECT lead_id, count(*) AS units,
                    list({'unit_id': unit_id, 'list_price': list_price} ORDER BY n) FILTER (n <= 5) AS offers
             FROM ranked GROUP BY lead_id)
SELECT l.id AS lead_id, l.assigned_to, coalesce(p.units, 0) AS fitting_units, coalesce(p.offers, []) AS offers
FROM open_leads l LEFT JOIN per_lead p ON p.lead_id = l.id
