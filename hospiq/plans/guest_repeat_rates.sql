-- Repeat guests and days between arrivals per country and loyalty tier.
WITH stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM reservations
  ) WHERE rn = 1 AND status IS NOT NULL AND status NOT IN ('cancelled', 'no_show')
), s AS (
  SELECT g.id, upper(trim(g.country_code)) AS country_code, lower(trim(g.loyalty_tier)) AS loyalty_tier,
         lead(s.checkin_date) OVER (PARTITION BY g.id ORDER BY s.checkin_date, s.id) - s.checkin_date AS gap
  FROM stays s JOIN guests g ON g.id = s.guest_id
), per_guest AS (
  SELECT country_code, loyalty_tier, id, count(*) AS n FROM s GROUP BY ALL
), counts AS (
  SELECT country_code, loyalty_tier, count(*) AS guests, count(*) FILTER (n > 1) AS repeat_guests
  FROM per_guest GROUP BY ALL
), gaps AS (
  SELECT country_code, loyalty_tier, avg(gap) AS a, median(gap) AS m FROM s GROUP BY ALL
)
SELECT c.country_code, c.loyalty_tier, guests, repeat_guests,
       ((2000 * repeat_guests + guests) // (2 * guests)) / 10.0 AS repeat_rate_pct,
       a AS avg_days_between, m AS median_days_between
FROM counts c JOIN gaps g ON c.country_code IS NOT DISTINCT FROM g.country_code
                         AND c.loyalty_tier IS NOT DISTINCT FROM g.loyalty_tier
