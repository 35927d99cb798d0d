-- Counts per actual and predicted class (rule score above 50), empty cells included.
WITH i AS (SELECT DISTINCT ON (id) * FROM interactions),
s AS (SELECT lead_id, count(*) AS n, count(*) FILTER (WHERE interaction_type = 'showroom_visit') AS v
      FROM i WHERE lead_id IS NOT NULL GROUP BY lead_id),
p AS (
  SELECT l.id AS lead_id, CASE WHEN l.status = 'converted' THEN 1 ELSE 0 END AS y,
         least(20 + CASE WHEN l.source_channel IN ('referral', 'event') THEN 20 ELSE 0 END
                  + CASE WHEN l.interest_level = 'hot' THEN 25 WHEN l.interest_level = 'warm' THEN 10 ELSE 0 END
                  + CASE WHEN coalesce(s.v, 0) > 0 THEN 20 ELSE 0 END
                  + CASE WHEN coalesce(s.n, 0) >= 5 THEN 10 ELSE 0 END, 90) AS pts
  FROM leads l LEFT JOIN s ON s.lead_id = l.id
),
g AS (SELECT a.actual, b.predicted FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) b(predicted))
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       count(p.lead_id) AS count
FROM g LEFT JOIN p ON p.y = g.actual AND (CASE WHEN p.pts > 50 THEN 1 ELSE 0 END) = g.predicted
GROUP BY g.actual, g.predicted
