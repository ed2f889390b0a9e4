-- The booking fact after a second run with a lookback of seven days.
WITH batch AS (
    SELECT * FROM fct_bookings_after_load
    WHERE (tsp_booked + INTERVAL 7 DAY < (SELECT max(tsp_booked) FROM fct_bookings)) IS NOT TRUE
)
SELECT * FROM fct_bookings ANTI JOIN batch USING (booking_id)
UNION ALL SELECT * FROM batch
