-- Bookings and revenue per known user and day.
SELECT user_id,
       tsp_booked::DATE AS dt_date,
       ifnull(sum(gross_revenue_brl_amt), 0) AS gross_revenue,
       ifnull(sum(commission_revenue_brl_amt), 0) AS net_revenue,
       count(*) AS nr_bookings,
       count(*) FILTER (booking_status = 'completed') AS nr_completed_bookings
FROM fct_bookings
WHERE user_id IS NOT NULL
GROUP BY ALL
