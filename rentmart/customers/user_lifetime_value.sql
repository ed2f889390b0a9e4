-- Each customer's gross and net lifetime value and segment.
SELECT user_id,
       count(*) AS nr_bookings,
       sum(gross_revenue_amt) AS ltv_gross,
       sum(commission_revenue_amt) AS ltv_net,
       ifnull(sum(gross_revenue_brl_amt), 0) AS ltv_gross_brl,
       ifnull(sum(commission_revenue_brl_amt), 0) AS ltv_net_brl,
       if(ltv_gross_brl < 5000, 'standard', if(ltv_gross_brl < 10000, 'top_tier', 'vip')) AS segment
FROM fct_bookings
WHERE user_id IS NOT NULL
GROUP BY user_id
