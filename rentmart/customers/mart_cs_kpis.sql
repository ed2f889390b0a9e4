-- Customer-success figures per day, comparing the last 30 days with the 30 before.
SELECT dt_date,
       count(*) FILTER (is_active) AS active_users,
       avg(is_active::INT) FILTER (was_active) AS retention_rate,
       avg((NOT is_active)::INT) FILTER (was_active) AS churn_rate,
       sum(current_revenue)::DOUBLE / nullif(active_users, 0) AS arpu,
       sum(commission)::DOUBLE / count(*) FILTER (is_known) AS ltv_avg,
       ifnull(sum(current_revenue - previous_revenue) FILTER (previous_revenue > 0), 0) AS expansion_revenue
FROM (
    SELECT dt_date, user_id,
           bool_or(is_session) AS is_known,
           sum(commission) AS commission,
           bool_or(is_session AND dt_date - day < 30) AS is_active,
           bool_or(is_session AND dt_date - day BETWEEN 30 AND 59) AS was_active,
           sum(if(dt_date - day < 30, revenue, 0)) AS current_revenue,
           sum(if(dt_date - day BETWEEN 30 AND 59, revenue, 0)) AS previous_revenue
    FROM session_calendar JOIN user_events ON day <= dt_date
    GROUP BY dt_date, user_id
)
GROUP BY dt_date
