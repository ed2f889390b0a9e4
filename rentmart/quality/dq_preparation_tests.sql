-- Offending rows per data test of the staging and intermediate models.
SELECT model,
       result[1] AS column_name,
       result[2] AS test,
       result[3] AS severity,
       result[4] AS failures
FROM (
    SELECT 'stg_partners', unnest([
        ('partner_id', 'unique', 'error', count(*) FILTER (copies > 1 AND partner_id IS NOT NULL)),
        ('partner_id', 'not_null', 'error', count(*) FILTER (partner_id IS NULL))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY partner_id) AS copies FROM stg_partners)
    UNION ALL
    SELECT 'stg_sessions', unnest([
        ('session_id', 'unique', 'error', count(*) FILTER (copies > 1 AND session_id IS NOT NULL)),
        ('session_id', 'not_null', 'error', count(*) FILTER (session_id IS NULL))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY session_id) AS copies FROM stg_sessions)
    UNION ALL
    SELECT 'stg_searches', unnest([
        ('search_id', 'unique', 'error', count(*) FILTER (copies > 1 AND search_id IS NOT NULL)),
        ('search_id', 'not_null', 'error', count(*) FILTER (search_id IS NULL))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS copies FROM stg_searches)
    UNION ALL
    SELECT 'stg_bookings', unnest([
        ('booking_id', 'unique', 'error', count(*) FILTER (copies > 1 AND booking_id IS NOT NULL)),
        ('booking_id', 'not_null', 'error', count(*) FILTER (booking_id IS NULL)),
        ('tsp_booked', 'no_future_dates', 'error', count(*) FILTER (tsp_booked > TIMESTAMP '2025-04-01'))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY booking_id) AS copies FROM stg_bookings)
    UNION ALL
    SELECT 'stg_cancellations', unnest([
        ('cancellation_id', 'unique', 'error', count(*) FILTER (copies > 1 AND cancellation_id IS NOT NULL)),
        ('cancellation_id', 'not_null', 'error', count(*) FILTER (cancellation_id IS NULL))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY cancellation_id) AS copies FROM stg_cancellations)
    UNION ALL
    SELECT 'int_partners', unnest([
        ('partner_id', 'unique', 'error', count(*) FILTER (copies > 1 AND partner_id IS NOT NULL)),
        ('partner_id', 'not_null', 'error', count(*) FILTER (partner_id IS NULL)),
        ('partner_status', 'not_null', 'error', count(*) FILTER (partner_status IS NULL)),
        ('commission_rate_num', 'not_null', 'error', count(*) FILTER (commission_rate_num IS NULL)),
        ('is_active_partner_flag', 'not_null', 'error', count(*) FILTER (is_active_partner_flag IS NULL)),
        ('is_valid_commission_flag', 'not_null', 'error', count(*) FILTER (is_valid_commission_flag IS NULL)),
        ('partner_status', 'accepted_values', 'error',
            count(*) FILTER (partner_status NOT IN ('active', 'inactive', 'suspended'))),
        ('commission_rate_num', 'between', 'warn',
            count(*) FILTER (partner_status = 'active' AND commission_rate_num NOT BETWEEN 0.05 AND 0.30))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY partner_id) AS copies FROM int_partners)
    UNION ALL
    SELECT 'int_valid_sessions', unnest([
        ('session_id', 'unique', 'error', count(*) FILTER (copies > 1 AND session_id IS NOT NULL)),
        ('session_id', 'not_null', 'error', count(*) FILTER (session_id IS NULL)),
        ('nr_session_duration_minutes', 'not_null', 'error', count(*) FILTER (nr_session_duration_minutes IS NULL)),
        ('is_24h_session_duration_flag', 'not_null', 'error', count(*) FILTER (is_24h_session_duration_flag IS NULL)),
        ('is_anonymous_user_flag', 'not_null', 'error', count(*) FILTER (is_anonymous_user_flag IS NULL))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY session_id) AS copies FROM int_valid_sessions)
    UNION ALL
    SELECT 'int_valid_searches', unnest([
        ('search_id', 'unique', 'error', count(*) FILTER (copies > 1 AND search_id IS NOT NULL)),
        ('search_id', 'not_null', 'error', count(*) FILTER (search_id IS NULL)),
        ('nr_searches_5min', 'not_null', 'error', count(*) FILTER (nr_searches_5min IS NULL)),
        ('partner_id_clicked', 'relationships', 'error',
            count(*) FILTER (partner_id_clicked IS NOT NULL
                             AND partner_id_clicked NOT IN (SELECT partner_id FROM int_partners)))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS copies FROM int_valid_searches)
    UNION ALL
    SELECT 'int_valid_bookings', unnest([
        ('booking_id', 'unique', 'error', count(*) FILTER (copies > 1 AND booking_id IS NOT NULL)),
        ('booking_id', 'not_null', 'error', count(*) FILTER (booking_id IS NULL)),
        ('dt_dropoff', 'greater', 'error', count(*) FILTER (dt_dropoff <= dt_pickup)),
        ('partner_id', 'relationships', 'error',
            count(*) FILTER (partner_id IS NOT NULL AND partner_id NOT IN (SELECT partner_id FROM int_partners)))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY booking_id) AS copies FROM int_valid_bookings)
    UNION ALL
    SELECT 'int_cancellations', unnest([
        ('cancellation_id', 'unique', 'error', count(*) FILTER (copies > 1 AND cancellation_id IS NOT NULL)),
        ('cancellation_id', 'not_null', 'error', count(*) FILTER (cancellation_id IS NULL)),
        ('is_refund_anomaly_flag', 'not_null', 'error', count(*) FILTER (is_refund_anomaly_flag IS NULL)),
        ('is_late_cancellation_flag', 'not_null', 'error', count(*) FILTER (is_late_cancellation_flag IS NULL)),
        ('booking_id', 'relationships', 'error',
            count(*) FILTER (booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM stg_bookings)))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY cancellation_id) AS copies FROM int_cancellations)
) AS results (model, result)
