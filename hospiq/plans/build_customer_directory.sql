-- Hotel guests and property leads as one customer per email.
WITH stays AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS n FROM reservations)
    WHERE n = 1 AND status IS NOT NULL AND status NOT IN ('cancelled', 'no_show')),
per_guest AS (SELECT guest_id, count(*) AS stays, sum(total_amount) AS revenue FROM stays GROUP BY guest_id),
spent AS (SELECT guest_id, sum(total_amount) AS spend FROM (SELECT DISTINCT id, guest_id, total_amount FROM sales_tickets)
          GROUP BY guest_id),
records AS (
    SELECT id AS guest_id, NULL AS lead_id, nullif(lower(trim(email)), '') AS email, 0 AS converted FROM guests
    UNION ALL
    SELECT NULL, id, nullif(lower(trim(email)), ''), CASE WHEN status = 'converted' THEN 1 ELSE 0 END FROM leads)
SELECT min(r.guest_id) AS guest_id, min(lead_id) AS lead_id, email, count(r.guest_id) AS guest_records,
       count(lead_id) AS lead_records, coalesce(sum(stays), 0) AS stays, coalesce(sum(revenue), 0) AS stay_revenue,
       coalesce(sum(spend), 0) AS restaurant_spend, sum(converted) AS converted_leads,
       count(r.guest_id) > 0 AND sum(converted) > 0 AS guest_and_buyer
FROM records r LEFT JOIN per_guest p ON p.guest_id = r.guest_id LEFT JOIN spent s ON s.guest_id = r.guest_id
GROUP BY email, coalesce(email, 'guest ' || r.guest_id, 'lead ' || lead_id)
