-- Precision, recall, F1 and support per class of the rule score above 50, with accuracy and means.
WITH i AS (SELECT DISTINCT ON (id) * FROM interactions),
s AS (SELECT lead_id, count(*) AS n, count(*) FILTER (WHERE interaction_type = 'showroom_visit') AS v
      FROM i WHERE lead_id IS NOT NULL GROUP BY lead_id),
p AS (
  SELECT CASE WHEN l.status = 'converted' THEN 1 ELSE 0 END AS y,
         CASE WHEN least(20 + CASE WHEN l.source_channel IN ('referral', 'event') THEN 20 ELSE 0 END
                  + CASE WHEN l.interest_level = 'hot' THEN 25 WHEN l.interest_level = 'warm' THEN 10 ELSE 0 END
                  + CASE WHEN coalesce(s.v, 0) > 0 THEN 20 ELSE 0 END
                  + CASE WHEN coalesce(s.n, 0) >= 5 THEN 10 ELSE 0 END, 90) > 50 THEN 1 ELSE 0 END AS yhat
  FROM leads l LEFT JOIN s ON s.lead_id = l.id
), c AS (
  SELECT count(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn, count(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn, count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp FROM p
), m AS (
  SELECT *, coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0) AS p0, coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0) AS r0,
         coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS p1, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS r1,
         tn + fp AS s0, fn + tp AS s1, tn + fp + fn + tp AS n FROM c
), f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
         coalesce(CAST(tp + tn AS DOUBLE) / nullif(n, 0), 0) AS acc FROM m
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f UNION ALL
SELECT '1', p1, r1, f1, s1 FROM f UNION ALL
SELECT 'accuracy', acc, acc, acc, n FROM f UNION ALL
SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f UNION ALL
SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
       coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM f
