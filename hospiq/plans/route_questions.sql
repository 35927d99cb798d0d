-- Report and date arguments of each message: domain first, then topic.
WITH m AS (SELECT DISTINCT ON (message_id) message_id, lower(message) AS t, CAST(timezone('UTC', sent_at) AS DATE) AS d FROM chat_messages)
SELECT message_id,
  CASE WHEN (t LIKE '%hotel%' OR t LIKE '%ocupación%' OR t LIKE '%habitación%' OR t LIKE '%adr%' OR t LIKE '%revpar%') THEN
         CASE WHEN (t LIKE '%hoy%' OR t LIKE '%actual%') THEN 'hotel_kpis_daily'
              WHEN (t LIKE '%forecast%' OR t LIKE '%predicción%' OR t LIKE '%próximos%' OR t LIKE '%futuro%') THEN 'hotel_forecast'
              WHEN (t LIKE '%mes%' OR t LIKE '%mensual%' OR t LIKE '%resumen%' OR t LIKE '%promedio%' OR t LIKE '%año%' OR t LIKE '%anual%') THEN 'hotel_kpis_summary'
              ELSE 'hotel_kpis_daily' END
       WHEN (t LIKE '%restaurante%' OR t LIKE '%comida%' OR t LIKE '%ventas%' OR t LIKE '%menú%' OR t LIKE '%cubierto%') THEN
         CASE WHEN (t LIKE '%producto%' OR t LIKE '%más vendido%' OR t LIKE '%popular%' OR t LIKE '%top%') THEN 'restaurant_top_products'
              ELSE 'restaurant_by_service' END
       WHEN (t LIKE '%inmobiliaria%' OR t LIKE '%unidad%' OR t LIKE '%departamento%' OR t LIKE '%lead%' OR t LIKE '%contrato%' OR t LIKE '%venta%') THEN
         CASE WHEN (t LIKE '%funnel%' OR t LIKE '%etapa%' OR t LIKE '%estado de leads%') THEN 'realestate_funnel'
              WHEN (t LIKE '%disponible%' OR t LIKE '%inventario%') THEN 'realestate_units'
              ELSE 'realestate_funnel' END
       ELSE 'unknown' END AS report,
  CASE WHEN (t LIKE '%hotel%' OR t LIKE '%ocupación%' OR t LIKE '%habitación%' OR t LIKE '%adr%' OR t LIKE '%revpar%') THEN
         CASE WHEN (t LIKE '%hoy%' OR t LIKE '%actual%') THEN d
              WHEN (t LIKE '%forecast%' OR t LIKE '%predicción%' OR t LIKE '%próximos%' OR t LIKE '%futuro%') THEN NULL
              WHEN (t LIKE '%mes%' OR t LIKE '%mensual%') THEN CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE)
              WHEN (t LIKE '%resumen%' OR t LIKE '%promedio%' OR t LIKE '%año%' OR t LIKE '%anual%') THEN CAST(date_trunc('year', d) AS DATE)
              ELSE d END
       WHEN (t LIKE '%restaurante%' OR t LIKE '%comida%' OR t LIKE '%ventas%' OR t LIKE '%menú%' OR t LIKE '%cubierto%') THEN
         CASE WHEN (t LIKE '%producto%' OR t LIKE '%más vendido%' OR t LIKE '%popular%' OR t LIKE '%top%') THEN NULL
              ELSE CAST(d - INTERVAL 30 DAY AS DATE) END
       END AS start_date,
  CASE WHEN (t LIKE '%hotel%' OR t LIKE '%ocupación%' OR t LIKE '%habitación%' OR t LIKE '%adr%' OR t LIKE '%revpar%') THEN
         CASE WHEN (t LIKE '%hoy%' OR t LIKE '%actual%') THEN d
              WHEN (t LIKE '%forecast%' OR t LIKE '%predicción%' OR t LIKE '%próximos%' OR t LIKE '%futuro%') THEN NULL
              WHEN (t LIKE '%mes%' OR t LIKE '%mensual%') THEN CAST(date_trunc('month', d) - INTERVAL 1 DAY AS DATE)
              ELSE d END
       WHEN (t LIKE '%restaurante%' OR t LIKE '%comida%' OR t LIKE '%ventas%' OR t LIKE '%menú%' OR t LIKE '%cubierto%') THEN
         CASE WHEN (t LIKE '%producto%' OR t LIKE '%más vendido%' OR t LIKE '%popular%' OR t LIKE '%top%') THEN NULL ELSE d END
       END AS end_date
FROM m
