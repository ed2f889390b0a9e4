-- Defective raw rows per table and kind.
WITH counts AS (
    SELECT 'raw_partners' AS source_table,
           count(*) AS total_rows,
           count(*) - count(DISTINCT partner_id) AS duplicate_id,
           count(*) FILTER (status <> lower(status)) AS status_case
    FROM raw_partners
    UNION ALL BY NAME
    SELECT 'raw_sessions' AS source_table,
           count(*) AS total_rows,
           count(*) - count(DISTINCT session_id) AS duplicate_id,
           count(*) FILTER (device <> lower(device)) AS device_case,
           count(*) FILTER (country <> upper(country)) AS country_case,
           count(*) FILTER (ended_at - started_at > INTERVAL 1 DAY) AS over_24h,
           count(*) FILTER (ended_at < started_at) AS ends_before_start,
           count(*) FILTER (is_bot) AS bot
    FROM raw_sessions
    UNION ALL BY NAME
    SELECT 'raw_searches' AS source_table,
           count(*) AS total_rows,
           count(*) - count(DISTINCT search_id) AS duplicate_id,
           count(*) FILTER (dropoff_date < pickup_date) AS inverted_dates,
           count(*) FILTER (place <> name) AS location_case
    FROM raw_searches JOIN place_names ON place = pickup_location
    UNION ALL BY NAME
    SELECT 'raw_bookings' AS source_table,
           count(*) AS total_rows,
           count(*) - count(DISTINCT booking_id) AS duplicate_id,
           count(*) FILTER (status <> lower(status)) AS status_case,
           count(*) FILTER (total_amount < 0) AS negative_amount,
           count(*) FILTER (total_amount = 0) AS zero_amount,
           count(*) FILTER (total_amount > 15000) AS high_amount
    FROM raw_bookings
    UNION ALL BY NAME
    SELECT 'raw_cancellations' AS source_table, count(*) AS total_rows,
           count(*) - count(DISTINCT cancellation_id) AS duplicate_id,
           count(*) FILTER (days_before_pickup < 0) AS after_pickup
    FROM raw_cancellations
)
SELECT source_table, defect, affected_rows, total_rows,
       affected_rows / nullif(total_rows, 0) AS affected_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source_table, total_rows)) INTO NAME defect VALUE affected_rows)
