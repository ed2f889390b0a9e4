-- Cancelled bookings of known users by reason, with the user's first confirmed booking in the seven days after.
WITH cancelled AS (
    SELECT lost.user_id, lost.partner_id, tsp_cancelled, cancellation_reason,
           (SELECT min({booked_at: kept.tsp_booked, booking_id: kept.booking_id, partner_id: kept.partner_id})
            FROM fct_bookings AS kept
            WHERE kept.user_id = lost.user_id AND kept.is_gross_booking_flag = 1
              AND kept.tsp_booked BETWEEN tsp_cancelled AND tsp_cancelled + INTERVAL 7 DAY) AS again
    FROM fct_bookings AS lost JOIN int_cancellations USING (cancellation_id)
    WHERE lost.is_cancelled_booking_flag = 1 AND lost.user_id IS NOT NULL
)
SELECT cancellation_reason,
       count(*) AS nr_cancelled,
       count(again) AS nr_rebooked,
       count(*) FILTER (again.partner_id = cancelled.partner_id) AS nr_with_same_partner,
       nr_rebooked / nr_cancelled AS rebooking_rate,
       avg(epoch_us(again.booked_at) - epoch_us(tsp_cancelled)) / 3600e6 AS avg_hours_to_rebook
FROM cancelled
GROUP BY cancellation_reason
