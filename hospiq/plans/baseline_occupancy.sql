-- Calendar-rule occupancy for the 14 days from 2025-01-01, the day after the KPI mart ends.
SELECT CAST(d AS DATE) AS forecast_date,
       CAST(least(greatest(70 + CASE WHEN dayofweek(d) IN (0, 6) THEN 12 ELSE 0 END
                              + CASE WHEN month(d) IN (12, 1, 2) THEN 8 ELSE 0 END, 35), 97) AS DOUBLE)
         AS predicted_occupancy_pct,
       dayname(d) AS day_of_week, 'low' AS confidence
FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-15', INTERVAL 1 DAY) t(d)
