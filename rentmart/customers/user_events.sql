-- Sessions and bookings of known users, by day.
SELECT *, date_trunc('month', day)::DATE AS month
FROM (
    SELECT user_id, tsp_started::DATE AS day, true AS is_session, 0 AS revenue, 0 AS commission FROM stg_sessions
    UNION ALL
    SELECT user_id, tsp_booked::DATE, false,
           ifnull(gross_revenue_brl_amt, 0),
           ifnull(commission_revenue_brl_amt, 0)
    FROM fct_bookings
)
WHERE user_id IS NOT NULL
