-- Sessions with their duration and flags.
SELECT *,
       if(tsp_ended >= tsp_started, date_sub('minute', tsp_started, tsp_ended), NULL) AS nr_session_duration_minutes,
       user_id IS NULL AS is_anonymous_user_flag,
       (nr_session_duration_minutes <= 1440) IS TRUE AS is_24h_session_duration_flag
FROM stg_sessions
