-- The customers whom a cancellation leaves without a booking, per month and kind.
WITH latest AS (
    SELECT user_id, tsp_cancelled, cancelled_by, date_trunc('month', tsp_cancelled)::DATE AS month_start,
           sum(total_amount_brl_amt) OVER (PARTITION BY user_id, month_start) AS lost
    FROM fct_bookings JOIN int_cancellations USING (cancellation_id)
    WHERE user_id IS NOT NULL AND booking_status = 'cancelled'
    QUALIFY row_number() OVER (PARTITION BY user_id, month_start ORDER BY tsp_cancelled DESC, cancellation_id) = 1
), active AS (
    SELECT DISTINCT user_id AS visitor, (date_trunc('month', tsp_started) + INTERVAL 1 MONTH)::DATE AS next_month
    FROM stg_sessions WHERE user_id IS NOT NULL
)
SELECT *, churned_previous / nullif(active_previous, 0) AS churn_rate
FROM (
    SELECT month_start,
           CASE WHEN cancelled_by = 'customer' THEN 'voluntary'
                WHEN cancelled_by IN ('partner', 'system', 'admin') THEN 'involuntary' ELSE 'unknown' END AS churn_kind,
           count(*) AS churned_users,
           ifnull(sum(lost), 0) AS lost_amount_brl,
           (SELECT count(*) FROM active AS anyone WHERE anyone.next_month = month_start) AS active_previous,
           count(visitor) AS churned_previous
    FROM latest LEFT JOIN active ON visitor = user_id AND next_month = month_start
    WHERE NOT EXISTS (
        SELECT 1 FROM fct_bookings AS b
        WHERE b.user_id = latest.user_id AND booking_status <> 'cancelled'
          AND date_trunc('month', tsp_booked) <= month_start AND dt_dropoff >= tsp_cancelled::DATE
    )
    GROUP BY 1, 2
)
