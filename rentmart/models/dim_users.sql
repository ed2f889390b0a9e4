-- Each user's first session.
SELECT DISTINCT ON (user_id) user_id,
       tsp_started AS first_session_at,
       channel_name AS first_channel,
       device_type AS first_device,
       country_code AS first_country,
       false AS is_anonymous_user
FROM stg_sessions
WHERE user_id IS NOT NULL
ORDER BY tsp_started, session_id
