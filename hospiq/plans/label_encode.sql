-- Sorted-order codes of lead categories fitted on leads created before 2024-07-01; unseen values 0.
WITH fit AS (SELECT * FROM leads WHERE created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
sc AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "C") - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT coalesce(source_channel, 'unknown') AS v FROM fit)),
il AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "C") - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT coalesce(interest_level, 'unknown') AS v FROM fit)),
ut AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "C") - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT coalesce(unit_type_interest, 'unknown') AS v FROM fit))
SELECT l.id AS lead_id, coalesce(sc.code, 0) AS source_channel_code, coalesce(il.code, 0) AS interest_level_code,
       coalesce(ut.code, 0) AS unit_type_interest_code
FROM leads l
LEFT JOIN sc ON sc.v = coalesce(l.source_channel, 'unknown')
LEFT JOIN il ON il.v = coalesce(l.interest_level, 'unknown')
LEFT JOIN ut ON ut.v = coalesce(l.unit_type_interest, 'unknown')
