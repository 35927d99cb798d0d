-- Current stays repriced from the room type's base rate and the check-in day's season and weekday factors.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1
)
SELECT s.id, t.code AS room_type_code, s.checkin_date, CAST(s.checkout_date - s.checkin_date AS INTEGER) AS nights,
       CAST(round(t.base_rate * f.season * f.weekday, 2) AS DECIMAL(10, 2)) AS priced_rate,
       CAST(round(CAST(round(t.base_rate * f.season * f.weekday, 2) AS DECIMAL(10, 2)) * (s.checkout_date - s.checkin_date), 2)
            AS DECIMAL(12, 2)) AS priced_total
FROM stays s JOIN rooms r ON r.id = s.room_id JOIN room_types t ON t.id = r.room_type_id
CROSS JOIN LATERAL (SELECT
  CASE WHEN month(s.checkin_date) IN (12, 1, 2) THEN 1.35 WHEN month(s.checkin_date) IN (6, 7, 8) THEN 1.20
       WHEN month(s.checkin_date) IN (9, 10, 11) THEN 1.05 ELSE 0.95 END::DECIMAL(4, 2) AS season,
  ([0.80, 0.82, 0.85, 0.90, 1.05, 1.25, 1.15])[(dayofweek(s.checkin_date) + 6) % 7 + 1]::DECIMAL(4, 2) AS weekday) f
