-- Users active in the window before the last one who were not active in the last, by window and kind of activity.
WITH aged AS (
    SELECT user_id, window_days,
           if(is_session, 'session', 'booking') AS activity,
           revenue,
           (DATE '2025-03-31' - day) // window_days AS windows_back
    FROM (SELECT *, unnest([30, 60, 90]) AS window_days FROM user_events)
    WHERE day <= DATE '2025-03-31'
), earlier AS (
    SELECT DISTINCT user_id,
           window_days, activity,
           sum(revenue) OVER (PARTITION BY user_id, window_days) AS paid
    FROM aged WHERE windows_back = 1
), lately AS (
    SELECT DISTINCT user_id, window_days, activity, true AS stayed FROM aged WHERE windows_back = 0
)
SELECT window_days, activity,
       count(*) AS active_previous,
       count(*) - count(stayed) AS churned_users,
       churned_users / active_previous AS churn_rate,
       ifnull(sum(paid) FILTER (stayed IS NULL), 0)::DOUBLE / nullif(sum(paid), 0) AS revenue_churn_rate
FROM earlier LEFT JOIN lately USING (user_id, window_days, activity)
GROUP BY window_days, activity
