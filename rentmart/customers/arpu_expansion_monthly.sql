-- Revenue per active user and the growth of existing customers, per month.
SELECT month_start,
       count(*) FILTER (is_active) AS active_users,
       sum(paid) AS revenue,
       revenue::DOUBLE / nullif(active_users, 0) AS arpu,
       count(*) FILTER (paid_before > 0) AS existing_customers,
       count(*) FILTER (paid_before > 0 AND paid > paid_before) AS growing_customers,
       ifnull(sum(paid - paid_before) FILTER (paid_before > 0), 0) AS expansion_revenue
FROM (
    SELECT month_start, user_id,
           bool_or(is_session AND month = month_start) AS is_active,
           sum(if(month = month_start, revenue, 0)) AS paid,
           sum(if(month + INTERVAL 1 MONTH = month_start, revenue, 0)) AS paid_before
    FROM (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start FROM user_events
    )
    JOIN user_events ON month <= month_start
    GROUP BY month_start, user_id
)
GROUP BY month_start
