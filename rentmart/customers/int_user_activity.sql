-- Sessions and searches per known user and day.
SELECT user_id,
       dt_session AS dt_date,
       count(*) AS nr_sessions,
       sum(nr_searches)::BIGINT AS nr_searches,
       max(tsp_started) AS last_session_at,
       (dt_session - lag(dt_session) OVER (PARTITION BY user_id ORDER BY dt_session))::INT AS days_since_last_activity
FROM fct_sessions
WHERE user_id IS NOT NULL
GROUP BY user_id, dt_session
