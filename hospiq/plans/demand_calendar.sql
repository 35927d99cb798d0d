-- Live demand factors, expected occupancy and expected covers for every hotel and day of 2023-2024.
WITH h AS (SELECT DISTINCT hotel_code FROM rooms),
d AS (SELECT CAST(x AS DATE) AS day FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(x)),
f AS (
  SELECT day,
         CAST(CASE WHEN month(day) IN (12, 1, 2) THEN 1.35 WHEN month(day) IN (6, 7, 8) THEN 1.20
                   WHEN month(day) IN (9, 10, 11) THEN 1.05 ELSE 0.95 END AS DECIMAL(4, 2)) AS season_factor,
         CAST(([0.80, 0.82, 0.85, 0.90, 1.05, 1.25, 1.15])[(dayofweek(day) + 6) % 7 + 1] AS DECIMAL(4, 2)) AS weekday_factor,
         (month(day) = 2 AND day(day) BETWEEN 5 AND 20) OR (month(day) = 4 AND day(day) BETWEEN 8 AND 16)
           OR (month(day) = 11 AND day(day) BETWEEN 1 AND 3) OR (month(day) = 12 AND day(day) >= 20)
           OR (month(day) = 1 AND day(day) <= 7) AS is_holiday
  FROM d
)
SELECT h.hotel_code, f.day, f.season_factor, f.weekday_factor, f.is_holiday,
       CAST(least(greatest(0.68 * f.season_factor * f.weekday_factor * CASE WHEN f.is_holiday THEN 1.20 ELSE 1 END, 0.35), 0.97)
            AS DOUBLE) AS expected_occupancy,
       CAST(greatest(floor(45 * f.season_factor), 2) AS INTEGER) AS covers_breakfast,
       35 AS covers_lunch,
       CAST(greatest(floor(55 * f.season_factor * f.weekday_factor), 2) AS INTEGER) AS covers_dinner,
       20 AS covers_bar, 15 AS covers_room_service
FROM h CROSS JOIN f
