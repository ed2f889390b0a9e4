-- Users with four or more bookings on one day.
SELECT user_id,
       tsp_booked::DATE AS dt_date,
       count(*) AS nr_bookings,
       count(DISTINCT partner_id) AS nr_partners,
       count(DISTINCT session_id) AS nr_sessions,
       min(tsp_booked) AS first_booked_at,
       max(tsp_booked) AS last_booked_at
FROM stg_bookings
WHERE user_id IS NOT NULL
GROUP BY ALL
HAVING nr_bookings >= 4
