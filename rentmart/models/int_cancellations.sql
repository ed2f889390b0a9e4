-- Cancellations of known bookings, with excessive refunds and late ones flagged.
SELECT c.*, total_amount_amt,
       (refund_amount_amt > total_amount_amt) IS TRUE AS is_refund_anomaly_flag,
       (days_before_pickup_qty < 0) IS TRUE AS is_late_cancellation_flag
FROM stg_cancellations AS c
JOIN stg_bookings USING (booking_id)
