-- The bookings after the daily load.
SELECT * FROM raw_bookings ANTI JOIN next_bookings USING (booking_id)
UNION ALL SELECT * FROM next_bookings
