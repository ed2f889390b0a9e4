-- Each partner's cancellation rate as a z-score among all partners.
SELECT *,
       avg(cancellation_rate) OVER () AS avg_rate,
       stddev_pop(cancellation_rate) OVER () AS std_rate,
       (cancellation_rate - avg_rate) / nullif(std_rate, 0) AS z_score,
       if(abs(z_score) > 2, 1, 0) AS is_outlier_flag
FROM (
    SELECT partner_id, partner_name, count(*) AS total_bookings,
           count(*) FILTER (booking_status = 'cancelled') AS total_cancellations,
           total_cancellations / total_bookings AS cancellation_rate
    FROM fct_bookings
    GROUP BY partner_id, partner_name
)
