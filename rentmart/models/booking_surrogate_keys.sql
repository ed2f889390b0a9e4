-- Hashed keys of each booking.
SELECT booking_id,
       md5(booking_id) AS booking_sk,
       md5(session_id) AS session_sk,
       md5(user_id) AS user_sk,
       md5(partner_id) AS partner_sk,
       md5(user_id || strftime(tsp_booked, '-%Y-%m-%d')) AS user_day_sk
FROM stg_bookings
