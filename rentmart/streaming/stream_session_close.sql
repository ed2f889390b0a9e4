-- The state of each session at the time of the run after the load.
SELECT session_id, user_id, tsp_started, tsp_ended, tsp_ended_final,
       if(tsp_ended_final IS NULL, 'open', if(tsp_ended IS NULL, 'forced', 'ended')) AS state
FROM fct_sessions_after_load
