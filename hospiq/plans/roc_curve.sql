-- False- and true-positive rate at each distinct rule-score threshold.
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
t AS (SELECT DISTINCT pts FROM p),
tot AS (SELECT count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM p)
SELECT CAST(t.pts AS DOUBLE) / 100 AS threshold,
       CAST((SELECT count(*) FROM p WHERE y = 0 AND p.pts >= t.pts) AS DOUBLE) / nullif(tot.neg, 0) AS fpr,
       CAST((SELECT count(*) FROM p WHERE y = 1 AND p.pts >= t.pts) AS DOUBLE) / nullif(tot.pos, 0) AS tpr
FROM t CROSS JOIN tot
