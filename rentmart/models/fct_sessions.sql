-- Each session with its searches, bookings and conversion.
SELECT session_id, user_id, tsp_started, tsp_ended, nr_session_duration_minutes,
       tsp_started::DATE AS dt_session,
       ifnull(tsp_ended, (
           SELECT tsp_started + INTERVAL 1 DAY FROM run_time WHERE tsp_started + INTERVAL 1 DAY < moment
       )) AS tsp_ended_final,
       channel_name, device_type, country_code, utm_source, utm_campaign, is_bot_flag, page_views_qty,
       searching.*, booking.*,
       (nr_searches > 0)::INT AS has_search_flag,
       (nr_bookings > 0)::INT AS has_booking_flag,
       (nr_valid_bookings > 0)::INT AS has_valid_booking_flag,
       has_search_flag * has_valid_booking_flag AS is_converted_session,
       if(nr_searches IN (1, 2), 'low', if(nr_searches IN (3, 4, 5), 'medium', 'high')) AS engagement_level,
       is_24h_session_duration_flag, 1 AS rn
FROM int_valid_sessions AS s,
LATERAL (
    SELECT count(*) AS nr_searches,
           ifnull(max(nr_searches_5min), 0) AS max_search_intensity
    FROM int_valid_searches WHERE session_id = s.session_id
) AS searching,
LATERAL (
    SELECT count(*) AS nr_bookings,
           count(*) FILTER (booking_status IN ('confirmed', 'completed')) AS nr_valid_bookings,
           count(*) FILTER (booking_status = 'completed') AS nr_completed_bookings,
           ifnull(sum(total_amount_brl_amt), 0) AS total_revenue_amt
    FROM int_valid_bookings WHERE session_id = s.session_id
) AS booking
