-- Sessions of the click stream, ended by more than 30 idle minutes.
WITH marked AS (
    SELECT *,
           (ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT event_id, user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
)
SELECT user_id,
       min(ts) AS session_start,
       max(ts) AS session_end,
       count(*) AS nr_events,
       count(*) FILTER (event_type = 'purchase') AS nr_purchases
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM marked)
GROUP BY user_id, session_no
