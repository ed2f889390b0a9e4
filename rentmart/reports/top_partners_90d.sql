-- The ten partners with the most gross revenue since 90 days before 2025-03-31.
SELECT partner_id, partner_name,
       sum(gross_revenue_amt) AS total_revenue,
       count(*) AS total_bookings
FROM fct_bookings
WHERE tsp_booked >= DATE '2024-12-31' AND booking_status <> 'cancelled'
GROUP BY ALL
ORDER BY total_revenue DESC, partner_id
LIMIT 10
