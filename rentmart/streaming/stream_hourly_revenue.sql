-- Bookings and revenue per hour and currency.
SELECT date_trunc('hour', tsp_booked) AS hour_start,
       upper(trim(currency_code, ' ')) AS currency,
       count(*) AS nr_bookings,
       count(*) FILTER (booking_status = 'cancelled') AS nr_cancelled,
       count(*) FILTER (total_amount_amt > 15000) AS nr_high_value,
       ifnull(sum(total_amount_amt) FILTER (booking_status IN ('confirmed', 'completed')), 0) AS gross_amt
FROM stg_bookings
GROUP BY ALL
