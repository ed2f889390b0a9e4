-- Latest bookings with a positive amount.
SELECT booking_id, session_id, user_id, partner_id,
       booked_at AS tsp_booked,
       pickup_date AS dt_pickup,
       dropoff_date AS dt_dropoff,
       name AS pickup_location_name,
       lower(car_category) AS car_category_name,
       daily_rate AS daily_rate_amt,
       total_amount AS total_amount_amt,
       currency AS currency_code,
       lower(status) AS booking_status,
       ifnull(payment_method, 'unknown') AS payment_method_name
FROM latest_bookings
LEFT JOIN place_names ON place = pickup_location
WHERE total_amount > 0
