-- The newest event of each source as seen every morning.
WITH arrivals (source_table, event_at) AS (
    SELECT 'raw_sessions', started_at FROM raw_sessions
    UNION ALL SELECT 'raw_searches', searched_at FROM raw_searches
    UNION ALL SELECT 'raw_bookings', booked_at FROM raw_bookings
    UNION ALL SELECT 'raw_cancellations', cancelled_at FROM raw_cancellations
), checks AS (
    SELECT unnest(['raw_sessions', 'raw_searches', 'raw_bookings', 'raw_cancellations']) AS source_table,
           checked_at
    FROM generate_series(TIMESTAMP '2024-10-02 08:00', TIMESTAMP '2025-04-02 08:00', INTERVAL 1 DAY)
        AS days (checked_at)
)
SELECT c.source_table, checked_at, max(event_at) AS latest_event_at,
       date_sub('minute', latest_event_at, checked_at) AS lag_minutes,
       count(*) FILTER (event_at >= checked_at - INTERVAL 1 DAY) AS rows_last_24h,
       rows_last_24h > 0 AS is_fresh
FROM checks AS c
LEFT JOIN arrivals AS a ON a.source_table = c.source_table AND event_at <= checked_at
GROUP BY c.source_table, checked_at
