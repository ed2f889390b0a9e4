-- Every raw id that its intermediate model lacks, with the first rule that it breaks.
SELECT source_table, row_id, reason, count(*) AS nr_raw_rows
FROM (
    SELECT 'raw_sessions' AS source_table, session_id AS row_id, 'bot' AS reason
    FROM raw_sessions ANTI JOIN int_valid_sessions USING (session_id)
    UNION ALL
    SELECT 'raw_searches', search_id,
           CASE WHEN nr_searches_5min IS NULL THEN 'inverted_dates'
                WHEN staged.session_id NOT IN (SELECT session_id FROM stg_sessions) THEN 'no_valid_session'
                WHEN nr_searches_5min >= 50 THEN 'too_frequent'
                ELSE 'unknown_partner' END
    FROM raw_searches ANTI JOIN int_valid_searches USING (search_id)
    LEFT JOIN search_intensity AS staged USING (search_id)
    UNION ALL
    SELECT 'raw_bookings', booking_id,
           CASE WHEN (latest.total_amount > 0) IS NOT TRUE THEN 'bad_amount'
                WHEN (latest.dropoff_date >= latest.pickup_date) IS NOT TRUE THEN 'bad_dates'
                WHEN latest.partner_id NOT IN (SELECT partner_id FROM raw_partners) THEN 'unknown_partner'
                ELSE 'inactive_partner' END
    FROM raw_bookings ANTI JOIN int_valid_bookings USING (booking_id)
    JOIN latest_bookings AS latest USING (booking_id)
    UNION ALL
    SELECT 'raw_cancellations', cancellation_id, 'no_valid_booking'
    FROM raw_cancellations ANTI JOIN int_cancellations USING (cancellation_id)
)
GROUP BY ALL
