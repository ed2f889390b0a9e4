-- Users who stayed, left, joined or came back, per month.
SELECT month_start,
       count(*) FILTER (is_active) AS active_users,
       count(*) FILTER (was_active) AS active_previous,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (was_active AND NOT is_active) AS churned_users,
       count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS reactivated_users,
       churned_users / nullif(active_previous, 0) AS churn_rate,
       retained_users / nullif(active_previous, 0) AS retention_rate
FROM (
    SELECT month_start, user_id,
           max(month) = month_start AS is_active,
           min(month) = month_start AS is_new,
           bool_or(month + INTERVAL 1 MONTH = month_start) AS was_active
    FROM (SELECT DISTINCT date_trunc('month', dt_date)::DATE AS month_start FROM session_calendar)
    JOIN user_events ON is_session AND month <= month_start
    GROUP BY month_start, user_id
)
GROUP BY month_start
