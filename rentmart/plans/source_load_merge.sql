-- Row and id counts of merging the daily load into each event table.
WITH ids AS (
    SELECT 'raw_sessions' AS source_table, session_id AS id, false AS is_load FROM raw_sessions
    UNION ALL SELECT 'raw_sessions', session_id, true FROM next_sessions
    UNION ALL SELECT 'raw_searches', search_id, false FROM raw_searches
    UNION ALL SELECT 'raw_searches', search_id, true FROM next_searches
    UNION ALL SELECT 'raw_bookings', booking_id, false FROM raw_bookings
    UNION ALL SELECT 'raw_bookings', booking_id, true FROM next_bookings
    UNION ALL SELECT 'raw_cancellations', cancellation_id, false FROM raw_cancellations
    UNION ALL SELECT 'raw_cancellations', cancellation_id, true FROM next_cancellations
)
SELECT source_table, count(id) FILTER (NOT is_load) AS rows_before,
       count(id) FILTER (NOT is_load AND in_both) AS rows_deleted,
       count(id) FILTER (is_load) AS rows_inserted,
       rows_before - rows_deleted + rows_inserted AS rows_after,
       count(DISTINCT id) FILTER (in_both) AS ids_updated,
       count(DISTINCT id) FILTER (is_load AND NOT in_both) AS ids_added,
       count(DISTINCT id) AS ids_after
FROM unnest(['raw_sessions', 'raw_searches', 'raw_bookings', 'raw_cancellations']) AS sources (source_table)
LEFT JOIN (SELECT *, count(DISTINCT is_load) OVER (PARTITION BY source_table, id) = 2 AS in_both FROM ids)
    USING (source_table)
GROUP BY source_table
