-- The latest version of each cancellation.
SELECT cancellation_id, booking_id,
       cancelled_at AS tsp_cancelled,
       ifnull(reason, 'unknown') AS cancellation_reason,
       ifnull(cancelled_by, 'unknown') AS cancelled_by,
       refund_amount AS refund_amount_amt,
       ifnull(refund_status, 'unknown') AS refund_status,
       days_before_pickup AS days_before_pickup_qty
FROM (SELECT DISTINCT * FROM raw_cancellations)
QUALIFY cancelled_at = max(cancelled_at) OVER (PARTITION BY cancellation_id)
