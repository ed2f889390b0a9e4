-- The latest version of each booking, valid or not.
SELECT DISTINCT * FROM raw_bookings QUALIFY booked_at = max(booked_at) OVER (PARTITION BY booking_id)
