-- Start and end dates of the relative phrase of each message, from its UTC date.
WITH m AS (SELECT DISTINCT ON (message_id) message_id, lower(message) AS t, CAST(timezone('UTC', sent_at) AS DATE) AS d FROM chat_messages)
SELECT message_id, d AS as_of,
  CASE WHEN (t LIKE '%hoy%' OR t LIKE '%today%') THEN d
       WHEN (t LIKE '%ayer%' OR t LIKE '%yesterday%') THEN CAST(d - INTERVAL 1 DAY AS DATE)
       WHEN (t LIKE '%último mes%' OR t LIKE '%ultimo mes%' OR t LIKE '%last month%') THEN CAST(d - INTERVAL 30 DAY AS DATE)
       WHEN (t LIKE '%última semana%' OR t LIKE '%ultima semana%' OR t LIKE '%last week%' OR t LIKE '%últimos 7%') THEN CAST(d - INTERVAL 7 DAY AS DATE)
       ELSE CAST(d - INTERVAL 30 DAY AS DATE) END AS start_date,
  CASE WHEN (t LIKE '%ayer%' OR t LIKE '%yesterday%') AND NOT (t LIKE '%hoy%' OR t LIKE '%today%') THEN CAST(d - INTERVAL 1 DAY AS DATE)
       ELSE d END AS end_date
FROM m
