-- Each valid booking with its session, partner, cancellation and revenue.
SELECT b.booking_id, b.session_id, b.user_id, b.partner_id, tsp_booked, dt_pickup, dt_dropoff, b.total_amount_amt,
       daily_rate_amt, total_amount_brl_amt, daily_rate_brl_amt, is_missing_fx_rate_flag, booking_status,
       pickup_location_name, car_category_name, currency_code, payment_method_name,
       channel_name, device_type, s.country_code AS session_country,
       partner_name, tier_name, commission_rate_num, commission_tier_name,
       cancellation_id, refund_amount_amt, is_refund_anomaly_flag, is_late_cancellation_flag,
       (booking_status IN ('confirmed', 'completed'))::INT AS is_gross_booking_flag,
       (booking_status = 'completed')::INT AS is_realized_booking_flag,
       (booking_status = 'cancelled')::INT AS is_cancelled_booking_flag,
       (cancellation_id IS NOT NULL)::INT AS has_cancellation_flag,
       if(is_gross_booking_flag = 1, b.total_amount_amt, 0) AS gross_revenue_amt,
       gross_revenue_amt::DECIMAL(38, 2) * commission_rate_num AS commission_revenue_amt,
       if(is_gross_booking_flag = 1, total_amount_brl_amt, 0) AS gross_revenue_brl_amt,
       gross_revenue_brl_amt * commission_rate_num AS commission_revenue_brl_amt,
       is_outlier_high_value_flag::INT AS is_high_value_booking
FROM int_valid_bookings AS b
LEFT JOIN int_valid_sessions AS s USING (session_id)
LEFT JOIN int_partners USING (partner_id)
LEFT JOIN (SELECT DISTINCT ON (booking_id) * FROM int_cancellations ORDER BY tsp_cancelled DESC, cancellation_id)
    USING (booking_id)
