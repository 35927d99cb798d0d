-- Leads and conversions per trimmed, lower-cased source channel.
SELECT lower(trim(source_channel)) AS source_channel, count(*) AS total_leads,
       count(*) FILTER (WHERE status = 'converted') AS converted,
       CAST((2 * count(*) FILTER (WHERE status = 'converted') * 1000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10
         AS conversion_rate_pct
FROM leads GROUP BY 1
