-- Sessions of the fact with a search intensity above 40.
SELECT session_id, user_id, country_code, device_type, count(*) AS nr_searches,
       max(nr_searches_5min) AS max_search_intensity
FROM stg_sessions
JOIN int_valid_searches USING (session_id)
GROUP BY ALL
HAVING max_search_intensity > 40
