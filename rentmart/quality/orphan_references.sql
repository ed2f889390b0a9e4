-- Ids that raw rows refer to but that their parent table lacks.
WITH mentions (child_table, column_name, missing_id, parent_table, child_id) AS (
    SELECT 'raw_searches', 'session_id', session_id, 'raw_sessions', search_id FROM raw_searches
    UNION ALL SELECT 'raw_searches', 'partner_id_clicked', partner_id_clicked, 'raw_partners', search_id
              FROM raw_searches
    UNION ALL SELECT 'raw_bookings', 'session_id', session_id, 'raw_sessions', booking_id FROM raw_bookings
    UNION ALL SELECT 'raw_bookings', 'partner_id', partner_id, 'raw_partners', booking_id FROM raw_bookings
    UNION ALL SELECT 'raw_cancellations', 'booking_id', booking_id, 'raw_bookings', cancellation_id
              FROM raw_cancellations
), parents (parent_table, missing_id) AS (
    SELECT 'raw_sessions', session_id FROM raw_sessions
    UNION SELECT 'raw_partners', partner_id FROM raw_partners
    UNION SELECT 'raw_bookings', booking_id FROM raw_bookings
)
SELECT child_table, column_name, missing_id, parent_table,
       count(*) AS nr_rows,
       count(DISTINCT child_id) AS nr_child_ids
FROM mentions ANTI JOIN parents USING (parent_table, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
