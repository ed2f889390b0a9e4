-- Confirmed rentals per partner, car category and day, from their pickup through their drop-off.
SELECT partner_id, car_category_name,
       day::DATE AS dt_date,
       count(*) AS nr_cars_out
FROM (
    SELECT partner_id, car_category_name,
           unnest(generate_series(dt_pickup, dt_dropoff, INTERVAL 1 DAY)) AS day
    FROM int_valid_bookings
    WHERE booking_status IN ('confirmed', 'completed')
)
GROUP BY ALL
