-- Distinct users of the last 1, 7 and 30 days, and new users, per day.
SELECT dt_date,
       count(*) FILTER (idle < 1) AS active_users_1d,
       count(*) FILTER (idle < 7) AS active_users_7d,
       count(*) FILTER (idle < 30) AS active_users_30d,
       count(*) FILTER (first_day = dt_date) AS new_users
FROM (
    SELECT dt_date, user_id, dt_date - max(day) AS idle, min(day) AS first_day
    FROM session_calendar JOIN user_events ON is_session AND day <= dt_date
    GROUP BY dt_date, user_id
)
GROUP BY dt_date
