-- Daily activity and revenue side by side, with the last 30 days taken from after the load.
SELECT user_id, dt_date,
       ifnull(nr_sessions, 0) AS nr_sessions,
       ifnull(nr_searches, 0) AS nr_searches,
       last_session_at,
       ifnull(nr_bookings, 0) AS nr_bookings,
       ifnull(nr_completed_bookings, 0) AS nr_completed_bookings,
       ifnull(gross_revenue, 0) AS gross_revenue,
       ifnull(net_revenue, 0) AS net_revenue
FROM (
    SELECT * FROM int_user_activity WHERE dt_date < DATE '2025-03-03'
    UNION ALL SELECT * FROM int_user_activity_after_load WHERE dt_date >= DATE '2025-03-03'
)
FULL JOIN (
    SELECT * FROM int_user_revenue WHERE dt_date < DATE '2025-03-03'
    UNION ALL SELECT * FROM int_user_revenue_after_load WHERE dt_date >= DATE '2025-03-03'
) USING (user_id, dt_date)
