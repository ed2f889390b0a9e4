-- The funnel per day, channel, device and country.
SELECT dt_session AS dt_date,
       channel_name, device_type, country_code,
       count(*) AS nr_sessions,
       count(*) FILTER (nr_searches > 0) AS nr_sessions_with_search,
       sum(nr_searches)::BIGINT AS nr_total_searches,
       count(*) FILTER (nr_bookings > 0) AS nr_sessions_with_booking,
       count(*) FILTER (nr_valid_bookings > 0) AS nr_sessions_with_valid_booking,
       sum(s.total_revenue_amt) AS total_revenue_amt,
       nr_total_searches / nr_sessions AS avg_searches_per_session,
       count(*) FILTER (engagement_level = 'high') AS nr_high_engagement_sessions,
       nr_sessions_with_search / nr_sessions AS search_rate,
       nr_sessions_with_booking / nr_sessions AS booking_rate,
       nr_sessions_with_booking / nullif(nr_sessions_with_search, 0) AS search_to_booking_rate,
       sum(s.total_revenue_amt)::DOUBLE / nr_sessions AS revenue_per_session,
       sum(s.total_revenue_amt)::DOUBLE / nullif(nr_sessions_with_booking, 0) AS avg_ticket
FROM fct_sessions AS s
GROUP BY dt_session, channel_name, device_type, country_code
