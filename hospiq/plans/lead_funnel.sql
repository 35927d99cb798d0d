-- Five non-nested stages rated against all leads, with lost leads and overall conversion.
WITH v AS (SELECT DISTINCT lead_id FROM interactions WHERE interaction_type = 'showroom_visit'),
c AS (
  SELECT count(*) AS n1, count(*) FILTER (WHERE status <> 'new') AS n2,
         count(*) FILTER (WHERE status IN ('qualified', 'converted')) AS n3,
         (SELECT count(*) FROM leads l JOIN v ON v.lead_id = l.id) AS n4,
         count(*) FILTER (WHERE status = 'converted') AS n5, count(*) FILTER (WHERE status = 'lost') AS lost
  FROM leads
), s AS (
  SELECT 1 AS stage_order, 'Leads' AS stage, n1 AS k, * FROM c UNION ALL
  SELECT 2, 'Contactados', n2, * FROM c UNION ALL
  SELECT 3, 'Calificados', n3, * FROM c UNION ALL
  SELECT 4, 'Visitas', n4, * FROM c UNION ALL
  SELECT 5, 'Contratos', n5, * FROM c
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, k AS lead_count,
       CASE WHEN n1 = 0 THEN 0.0 ELSE CAST((2 * k * 1000 + n1) // (2 * n1) AS DOUBLE) / 10 END AS conversion_rate,
       lost AS leads_lost,
       CASE WHEN n1 = 0 THEN 0.0 ELSE CAST((2 * n5 * 10000 + n1) // (2 * n1) AS DOUBLE) / 100 END AS overall_conversion_pct
FROM s
