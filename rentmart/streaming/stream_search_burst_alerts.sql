-- Five-minute windows in which a session made more than 50 searches.
SELECT session_id, window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS nr_searches,
       count(partner_id_clicked) AS nr_clicks
FROM (
    SELECT *,
           date_trunc('minute', searched_at) - to_minutes(unnest(range(5))) AS window_start
    FROM (SELECT DISTINCT * FROM raw_searches)
)
GROUP BY session_id, window_start
HAVING nr_searches > 50
