-- Each customer's trailing figures and health at every month end.
SELECT user_id, dt_reference,
       count(*) FILTER (is_session AND day > dt_reference - 7) AS activity_7d,
       count(*) FILTER (is_session AND day > dt_reference - 30) AS activity_30d,
       count(*) FILTER (NOT is_session AND day > dt_reference - 30) AS bookings_30d,
       ifnull(sum(revenue) FILTER (day > dt_reference - 30), 0) AS revenue_30d,
       (dt_reference - max(day) FILTER (is_session))::INT AS days_since_last_activity,
       days_since_last_activity < 30 AS is_active_flag,
       days_since_last_activity BETWEEN 30 AND 59 AS is_churned_flag,
       40 * 14 / (days_since_last_activity + 14) + 30 * activity_30d / (activity_30d + 3)
           + 30 * greatest(revenue_30d, 0)::DOUBLE / (greatest(revenue_30d, 0) + 1000) AS health_score
FROM (SELECT last_day(unnest(generate_series(DATE '2024-10-01', DATE '2025-03-01', INTERVAL 1 MONTH))) AS dt_reference)
JOIN user_events ON day <= dt_reference
GROUP BY user_id, dt_reference
HAVING bool_or(is_session)
