-- Exact ROC AUC (ties half) and accuracy at p > 0.5 of the rule score against conversion.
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
pairs AS (
  SELECT sum(CASE WHEN a.pts > b.pts THEN 1.0 WHEN a.pts = b.pts THEN 0.5 ELSE 0 END) AS won, count(*) AS n
  FROM p a JOIN p b ON a.y = 1 AND b.y = 0
)
SELECT CASE WHEN n > 0 THEN won / n END AS auc_roc,
       (SELECT avg(CASE WHEN (CASE WHEN pts > 50 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) FROM p) AS accuracy
FROM pairs
