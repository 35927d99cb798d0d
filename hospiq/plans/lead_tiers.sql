-- Risk level, action, older priority and colour band from the rule score.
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
)
SELECT lead_id, CAST(pts AS DOUBLE) AS score,
       CASE WHEN pts > 60 THEN 'high' WHEN pts > 35 THEN 'medium' ELSE 'low' END AS risk_level,
       CASE WHEN pts > 70 THEN 'contact_now' WHEN pts > 50 THEN 'book_visit' WHEN pts > 30 THEN 'nurture'
            ELSE 'reactivate_later' END AS action,
       CASE WHEN pts > 65 THEN 'high_priority' WHEN pts > 40 THEN 'active_follow_up' ELSE 'auto_nurture' END AS priority,
       CASE WHEN pts >= 70 THEN 'green' WHEN pts >= 40 THEN 'amber' ELSE 'red' END AS band
FROM p
