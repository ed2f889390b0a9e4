-- Sessions with more than 50 searches in five minutes.
SELECT session_id,
       count(*) AS nr_searches,
       count(*) FILTER (nr_searches_5min > 50) AS nr_over_limit,
       peak_intensity,
       min(tsp_searched) FILTER (nr_searches_5min = peak_intensity) AS peak_at,
       min(tsp_searched) FILTER (nr_searches_5min > 50) AS first_breach_at,
       CASE WHEN session_id IN (SELECT session_id FROM stg_sessions) THEN 'unflagged'
            WHEN session_id IN (SELECT session_id FROM raw_sessions) THEN 'bot'
            ELSE 'unknown' END AS session_state
FROM (SELECT *, max(nr_searches_5min) OVER (PARTITION BY session_id) AS peak_intensity FROM search_intensity)
WHERE peak_intensity > 50
GROUP BY session_id, peak_intensity
