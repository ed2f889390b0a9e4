-- The session fact after a second run with lookbacks of seven days on the end and ten on the start.
WITH batch AS (
    SELECT * FROM fct_sessions_after_load
    WHERE NOT EXISTS (SELECT 1 FROM fct_sessions)
       OR dt_session >= DATE '2025-03-23' AND (
           tsp_ended_final IS NULL
           OR tsp_ended_final + INTERVAL 7 DAY > (SELECT max(tsp_ended_final) FROM fct_sessions))
)
SELECT * FROM fct_sessions ANTI JOIN batch USING (session_id)
UNION ALL SELECT * FROM batch
