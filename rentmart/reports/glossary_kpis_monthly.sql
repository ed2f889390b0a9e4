-- Conversion rate, cancellation rate and average ticket per month.
SELECT month_start,
       ifnull(sessions, 0) AS nr_sessions,
       ifnull(converted, 0) AS nr_converted_sessions,
       converted / sessions AS conversion_rate,
       ifnull(confirmed, 0) AS nr_confirmed,
       ifnull(cancelled, 0) AS nr_cancelled,
       cancelled / nullif(confirmed, 0) AS cancellation_rate,
       ticket AS avg_ticket_brl
FROM (
    SELECT date_trunc('month', tsp_started)::DATE AS month_start,
           count(*) AS sessions,
           count(*) FILTER (nr_valid_bookings > 0) AS converted
    FROM fct_sessions GROUP BY ALL
)
FULL JOIN (
    SELECT date_trunc('month', tsp_booked)::DATE AS month_start,
           count(*) FILTER (is_gross_booking_flag = 1) AS confirmed,
           count(*) FILTER (booking_status = 'cancelled') AS cancelled,
           avg(total_amount_brl_amt) FILTER (is_gross_booking_flag = 1) AS ticket
    FROM fct_bookings GROUP BY ALL
) USING (month_start)
