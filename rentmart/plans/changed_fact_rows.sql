-- The fact rows that differ between full builds before and after the daily load.
SELECT 'fct_bookings' AS fact,
       coalesce(was.booking_id, now.booking_id) AS row_id,
       now.tsp_booked::DATE AS day,
       was.booking_status AS state_before, now.booking_status AS state_after
FROM fct_bookings AS was FULL JOIN fct_bookings_after_load AS now ON was.booking_id = now.booking_id
WHERE was IS DISTINCT FROM now
UNION ALL
SELECT 'fct_sessions', coalesce(was.session_id, now.session_id), now.dt_session,
       CASE WHEN was.tsp_ended IS NOT NULL THEN 'ended' WHEN was.tsp_ended_final IS NOT NULL THEN 'forced'
            WHEN was.session_id IS NOT NULL THEN 'open' END,
       CASE WHEN now.tsp_ended IS NOT NULL THEN 'ended' WHEN now.tsp_ended_final IS NOT NULL THEN 'forced'
            WHEN now.session_id IS NOT NULL THEN 'open' END
FROM fct_sessions AS was FULL JOIN fct_sessions_after_load AS now ON was.session_id = now.session_id
WHERE was IS DISTINCT FROM now
