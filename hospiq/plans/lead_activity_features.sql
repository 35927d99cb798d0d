-- Per-lead interaction counts, funnel span in whole days, budget and label.
WITH i AS (SELECT DISTINCT ON (id) * FROM interactions),
s AS (SELECT lead_id, count(*) AS n, count(*) FILTER (WHERE interaction_type = 'showroom_visit') AS v,
             min(interaction_date) AS lo, max(interaction_date) AS hi
      FROM i WHERE lead_id IS NOT NULL GROUP BY lead_id)
SELECT l.id AS lead_id, l.source_channel, l.interest_level, l.unit_type_interest, l.project_id,
       coalesce(s.n, 0) AS n_interactions, coalesce(s.v, 0) AS n_visits,
       CAST(coalesce((epoch_us(s.hi) - epoch_us(s.lo)) // 86400000000 + 1, 0) AS BIGINT) AS funnel_days,
       coalesce(CAST(l.budget_max AS DOUBLE), 200000.0) AS budget_max,
       CASE WHEN l.status = 'converted' THEN 1 ELSE 0 END AS converted
FROM leads l LEFT JOIN s ON s.lead_id = l.id
