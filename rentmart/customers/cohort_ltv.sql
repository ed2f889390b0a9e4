-- Users and their gross revenue by month of first session.
SELECT date_trunc('month', first_session_at)::DATE AS cohort_month,
       count(DISTINCT user_id) AS users,
       ifnull(sum(gross_revenue_amt), 0) AS total_ltv,
       round((1000 * total_ltv)::BIGINT // users * 0.001, 2)::DECIMAL(38, 2) AS avg_ltv_per_user
FROM dim_users
LEFT JOIN fct_bookings USING (user_id)
GROUP BY cohort_month
