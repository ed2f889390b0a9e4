-- Bookings whose refunds, other than denied ones, add up to more than their amount.
SELECT booking_id, partner_id,
       upper(trim(currency_code, ' ')) AS currency,
       total_amount_amt,
       count(*) AS nr_refunds,
       sum(refund_amount_amt) - total_amount_amt AS excess_amt,
       least(excess_amt, ifnull(sum(refund_amount_amt) FILTER (refund_status ILIKE 'pending'), 0)) AS stoppable_amt
FROM stg_bookings JOIN stg_cancellations USING (booking_id)
WHERE refund_amount_amt > 0 AND refund_status NOT ILIKE 'denied'
GROUP BY booking_id, partner_id, currency_code, total_amount_amt
HAVING sum(refund_amount_amt) > total_amount_amt
