-- Current stays arriving in June 2024 through channel 'ota' for guests from 'BO'.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1
)
SELECT count(*) AS total
FROM stays s JOIN guests g ON g.id = s.guest_id
WHERE s.checkin_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND s.channel = 'ota' AND g.country_code = 'BO'
