-- Each booking's amount against the bookings of its currency in the 30 days before.
WITH amounts AS (
    SELECT booking_id,
           upper(trim(currency_code, ' ')) AS currency,
           total_amount_amt,
           tsp_booked::DATE AS day
    FROM stg_bookings
), baselines AS (
    SELECT d.currency, d.day,
           count(total_amount_amt) AS baseline_count,
           avg(total_amount_amt) AS baseline_mean,
           stddev_pop(total_amount_amt) AS baseline_std
    FROM (SELECT DISTINCT currency, day FROM amounts) AS d
    LEFT JOIN amounts AS a ON a.currency = d.currency AND a.day BETWEEN d.day - 30 AND d.day - 1
    GROUP BY ALL
)
SELECT booking_id, currency, total_amount_amt, baseline_count, baseline_mean, baseline_std,
       (total_amount_amt - baseline_mean) / nullif(baseline_std, 0) AS z_score,
       if(abs(z_score) > 2, 1, 0) AS is_outlier_flag
FROM amounts JOIN baselines USING (currency, day)
