-- Each confirmed booking's commission at the rate then in force, against today's rate.
SELECT DISTINCT ON (booking_id) booking_id,
       partner_id,
       commission_rate AS rate_at_booking,
       lower(status) = 'active' AS was_active,
       commission_rate_num AS rate_current,
       total_amount_amt::DECIMAL(38, 2) * rate_at_booking AS commission_at_booking,
       total_amount_amt::DECIMAL(38, 2) * rate_current - commission_at_booking AS commission_difference
FROM stg_bookings
JOIN stg_partners USING (partner_id)
JOIN raw_partners USING (partner_id)
WHERE booking_status IN ('confirmed', 'completed')
ORDER BY if(updated_at <= tsp_booked, updated_at, NULL) DESC NULLS LAST, updated_at NULLS FIRST
