-- Visits of known users, ended by more than 30 idle minutes.
WITH activities (user_id, moment, kind) AS (
    SELECT user_id, tsp_started, 'start' FROM stg_sessions
    UNION ALL SELECT user_id, tsp_searched, 'search' FROM stg_searches JOIN stg_sessions USING (session_id)
    UNION ALL SELECT user_id, tsp_booked, 'booking' FROM stg_bookings
), marked AS (
    SELECT *,
           (moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) <= INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM activities WHERE user_id IS NOT NULL
)
SELECT user_id, visit_no, min(moment) AS visit_start, max(moment) AS visit_end,
       count(*) FILTER (kind = 'start') AS nr_session_starts,
       count(*) FILTER (kind = 'search') AS nr_searches,
       count(*) FILTER (kind = 'booking') AS nr_bookings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY moment) AS visit_no FROM marked)
GROUP BY ALL
