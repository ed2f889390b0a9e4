-- The verdict on each day's load of bookings.
SELECT tsp_booked::DATE AS load_date,
       count(*) AS nr_bookings,
       count(*) FILTER (total_amount_amt > 15000) AS nr_high_value,
       nr_high_value / nr_bookings AS high_value_share,
       50 * nr_high_value >= nr_bookings AS is_quarantined,
       if(is_quarantined, 0, nr_bookings) AS released_bookings,
       if(is_quarantined, ifnull(sum(gross_revenue_brl_amt), 0), 0) AS held_gross_brl
FROM fct_bookings
GROUP BY load_date
