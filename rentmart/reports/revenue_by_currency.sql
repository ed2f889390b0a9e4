-- Monthly gross revenue per currency.
SELECT *,
       gross_brl::DOUBLE / nullif(gross_amt - unconverted_amt, 0) AS effective_rate,
       gross_brl::DOUBLE / nullif(sum(gross_brl) OVER (PARTITION BY month_start), 0) AS share_of_month
FROM (
    SELECT date_trunc('month', tsp_booked)::DATE AS month_start,
           upper(trim(currency_code, ' ')) AS currency,
           count(*) AS nr_bookings, sum(gross_revenue_amt) AS gross_amt,
           count(*) FILTER (is_missing_fx_rate_flag) AS nr_missing_fx,
           ifnull(sum(gross_revenue_amt) FILTER (is_missing_fx_rate_flag), 0) AS unconverted_amt,
           ifnull(sum(gross_revenue_brl_amt), 0) AS gross_brl
    FROM fct_bookings
    WHERE is_gross_booking_flag = 1
    GROUP BY ALL
)
