-- What cancelled bookings cost, by reason and by who cancelled.
SELECT *,
       lost_amount_brl::DOUBLE / nullif(sum(lost_amount_brl) OVER (), 0) AS share_of_lost_amount
FROM (
    SELECT ifnull(c.cancellation_reason, 'no_record') AS cancellation_reason,
           ifnull(c.cancelled_by, 'no_record') AS cancelled_by,
           count(*) AS nr_bookings,
           ifnull(sum(total_amount_brl_amt), 0) AS lost_amount_brl,
           ifnull(sum(total_amount_brl_amt * commission_rate_num), 0) AS lost_commission_brl,
           count(*) FILTER (b.is_late_cancellation_flag) AS nr_late,
           count(*) FILTER (b.is_refund_anomaly_flag) AS nr_refund_anomalies
    FROM fct_bookings AS b
    LEFT JOIN int_cancellations AS c USING (cancellation_id)
    WHERE booking_status = 'cancelled'
    GROUP BY ALL
)
