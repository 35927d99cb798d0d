-- Conversations of the chat: questions of one session with at most 10 minutes between one and the next.
WITH m AS (SELECT DISTINCT ON (message_id) message_id, session_id, sent_at, lower(message) AS t FROM chat_messages),
tagged AS (
  SELECT message_id, session_id, timezone('UTC', sent_at) AS sent_at,
    CASE
      WHEN t LIKE '%ocupación%' OR t LIKE '%ocupacion%' OR t LIKE '%ocupado%' OR t LIKE '%hotel%'
        OR t LIKE '%habitaciones%' OR t LIKE '%huespedes%' THEN 'hotel_occupancy'
      WHEN t LIKE '%adr%' OR t LIKE '%tarifa promedio%' OR t LIKE '%precio por noche%' OR t LIKE '%tarifa diaria%'
        THEN 'hotel_adr'
      WHEN t LIKE '%ingresos hotel%' OR t LIKE '%revenue hotel%' OR t LIKE '%facturacion hotel%' THEN 'hotel_revenue'
      WHEN t LIKE '%forecast hotel%' OR t LIKE '%prediccion hotel%' OR t LIKE '%pronóstico hotel%'
        OR t LIKE '%ocupación futura%' OR t LIKE '%proximos dias%' THEN 'hotel_forecast'
      WHEN t LIKE '%ventas restaurante%' OR t LIKE '%restaurante%' OR t LIKE '%cena%' OR t LIKE '%almuerzo%'
        OR t LIKE '%desayuno%' OR t LIKE '%bar%' THEN 'restaurant_sales'
      WHEN t LIKE '%unidades%' OR t LIKE '%departamentos%' OR t LIKE '%disponibles%' OR t LIKE '%vendidas%'
        OR t LIKE '%inmobiliaria%' OR t LIKE '%proyecto%' THEN 'realestate_units'
      WHEN t LIKE '%leads%' OR t LIKE '%funnel%' OR t LIKE '%conversión%' OR t LIKE '%clientes inmobiliaria%'
        THEN 'realestate_funnel'
      WHEN t LIKE '%ayuda%' OR t LIKE '%help%' OR t LIKE '%que puedes%' OR t LIKE '%comandos%' OR t LIKE '%preguntar%'
        THEN 'help'
      ELSE 'unknown'
    END AS intent
  FROM m
),
marked AS (
  SELECT *, coalesce(session_id, 'message ' || message_id) AS owner,
         CASE WHEN sent_at - lag(sent_at) OVER w <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS starts
  FROM tagged WINDOW w AS (PARTITION BY coalesce(session_id, 'message ' || message_id) ORDER BY sent_at, message_id)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY owner ORDER BY sent_at, message_id) AS n FROM marked)
SELECT first(message_id ORDER BY sent_at, message_id) AS first_message_id, any_value(session_id) AS session_id,
       min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages,
       list(intent ORDER BY sent_at, message_id) AS intents, count(*) FILTER (intent = 'unknown') AS unknown_messages
FROM numbered GROUP BY owner, n
