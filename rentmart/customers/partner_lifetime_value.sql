-- Customers' lifetime value by the partner of their first confirmed booking.
WITH confirmed AS (
    SELECT * FROM fct_bookings WHERE user_id IS NOT NULL AND booking_status IN ('confirmed', 'completed')
), won AS (
    SELECT user_id, partner_id, partner_name,
           count(*) OVER (PARTITION BY user_id) AS nr_confirmed,
           sum(commission_revenue_brl_amt) OVER (PARTITION BY user_id, partner_id) AS own
    FROM confirmed
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY tsp_booked, booking_id) = 1
)
SELECT partner_id, partner_name, count(*) AS customers, count(*) FILTER (nr_confirmed > 1) AS repeat_customers,
       sum(v.ltv_gross) AS ltv_gross, sum(v.ltv_net) AS ltv_net,
       sum(v.ltv_gross_brl) AS ltv_gross_brl, sum(v.ltv_net_brl) AS ltv_net_brl,
       ifnull(sum(own), 0) AS own_net_brl,
       avg(v.ltv_gross_brl) AS avg_ltv_gross_brl, avg(v.ltv_net_brl) AS avg_ltv_net_brl
FROM won JOIN user_lifetime_value AS v USING (user_id)
GROUP BY ALL
