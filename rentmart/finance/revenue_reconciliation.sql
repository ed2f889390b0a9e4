-- Each month's steps from funnel revenue to gross and net revenue.
WITH bookings AS (
    SELECT b.*, total_amount_brl_amt AS amount,
           date_trunc('month', tsp_booked)::DATE AS booked_in, date_trunc('month', dt_session)::DATE AS started_in
    FROM fct_bookings AS b LEFT JOIN fct_sessions USING (session_id)
), months (month_start) AS (
    SELECT date_trunc('month', dt_date)::DATE FROM mart_funnel UNION SELECT booked_in FROM bookings
)
SELECT month_start,
       (SELECT ifnull(sum(total_revenue_amt), 0) FROM mart_funnel
        WHERE date_trunc('month', dt_date) = month_start) AS funnel_brl,
       (SELECT ifnull(sum(amount), 0) FROM bookings AS other
        WHERE other.started_in = month_start AND other.booked_in <> month_start) AS moved_out_brl,
       ifnull(sum(amount) FILTER (started_in <> month_start), 0) AS moved_in_brl,
       ifnull(sum(amount) FILTER (started_in IS NULL), 0) AS no_session_brl,
       ifnull(sum(amount), 0) AS booked_brl,
       ifnull(sum(amount) FILTER (booking_status = 'cancelled'), 0) AS cancelled_brl,
       ifnull(sum(amount) FILTER (booking_status NOT IN ('cancelled', 'confirmed', 'completed')), 0)
           AS other_status_brl,
       ifnull(sum(gross_revenue_brl_amt), 0) AS gross_brl,
       ifnull(sum(commission_revenue_brl_amt), 0) AS net_brl,
       count(*) FILTER (is_missing_fx_rate_flag) AS nr_missing_fx
FROM months LEFT JOIN bookings ON booked_in = month_start
GROUP BY month_start
