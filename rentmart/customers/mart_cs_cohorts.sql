-- Retention and revenue per user of each monthly cohort.
WITH member_months AS (
    SELECT user_id, min(month) AS cohort_month,
           unnest(generate_series(min(month), max(max(month)) OVER (), INTERVAL 1 MONTH))::DATE AS month
    FROM user_events WHERE is_session GROUP BY user_id
)
SELECT cohort_month,
       date_diff('month', cohort_month, month)::INT AS period_index,
       count(DISTINCT user_id) AS cohort_size,
       count(DISTINCT user_id) FILTER (is_session) AS retained_users,
       retained_users / cohort_size AS retention_rate,
       ifnull(sum(revenue), 0)::DOUBLE / cohort_size AS revenue_per_user
FROM member_months
LEFT JOIN user_events USING (user_id, month)
GROUP BY cohort_month, month
