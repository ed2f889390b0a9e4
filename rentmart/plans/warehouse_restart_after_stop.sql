-- Daily totals of both facts after the second run, however often it was stopped.
SELECT 'fct_bookings' AS fact,
       tsp_booked::DATE AS dt_date,
       count(*) AS row_count,
       count(DISTINCT booking_id) AS distinct_ids,
       ifnull(sum(total_amount_brl_amt), 0) AS amount_brl
FROM fct_bookings_incremental GROUP BY ALL
UNION ALL
SELECT 'fct_sessions', dt_session, count(*),
       count(DISTINCT session_id),
       sum(total_revenue_amt)
FROM fct_sessions_incremental GROUP BY ALL
