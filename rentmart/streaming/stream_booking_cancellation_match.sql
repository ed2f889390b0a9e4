-- Each cancellation with its booking, if there is a valid one.
SELECT cancellation_id, booking_id, tsp_cancelled, refund_amount_amt,
       tsp_booked IS NOT NULL AS is_matched,
       total_amount_amt,
       floor((epoch_us(tsp_cancelled) - epoch_us(tsp_booked)) / 6e7)::BIGINT AS minutes_to_cancel,
       (refund_amount_amt > total_amount_amt) IS TRUE AS is_refund_anomaly_flag
FROM stg_cancellations
LEFT JOIN stg_bookings USING (booking_id)
