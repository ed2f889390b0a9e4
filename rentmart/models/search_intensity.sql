-- Every staged search with its session's searches in the five minutes up to it.
SELECT *,
       count(*) OVER (PARTITION BY session_id ORDER BY epoch_us(tsp_searched) RANGE 300000000 PRECEDING)
           AS nr_searches_5min
FROM stg_searches
