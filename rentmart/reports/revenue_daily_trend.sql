-- Daily revenue without gaps, with trailing totals.
WITH days AS (
    SELECT dt_date, fl_is_weekend, count(booking_id) AS nr_bookings,
           count(*) FILTER (is_missing_fx_rate_flag) AS nr_missing_fx,
           ifnull(sum(gross_revenue_brl_amt), 0) AS gross_brl,
           ifnull(sum(commission_revenue_brl_amt), 0) AS commission_brl
    FROM dim_dates
    LEFT JOIN fct_bookings ON tsp_booked::DATE = dt_date
    WHERE dt_date >= (SELECT min(tsp_booked)::DATE FROM fct_bookings)
      AND dt_date <= (SELECT max(tsp_booked)::DATE FROM fct_bookings)
    GROUP BY ALL
)
SELECT *,
       (SELECT ifnull(sum(gross_revenue_brl_amt), 0) FROM fct_bookings
        WHERE tsp_booked::DATE BETWEEN dt_date - 6 AND dt_date) AS gross_brl_7d,
       (SELECT ifnull(sum(gross_revenue_brl_amt), 0) FROM fct_bookings
        WHERE tsp_booked::DATE BETWEEN date_trunc('month', dt_date) AND dt_date) AS gross_brl_mtd
FROM days
