-- Conversion per country and device, rounded half up to four places.
SELECT country_code, device_type,
       count(*) AS sessions,
       count(*) FILTER (nr_searches > 0) AS sessions_with_search,
       count(*) FILTER (nr_valid_bookings > 0) AS sessions_with_booking,
       round(100000 * sessions_with_search // sessions * 0.00001, 4)::DECIMAL(18, 4) AS session_to_search,
       round(100000 * sessions_with_booking // nullif(sessions_with_search, 0) * 0.00001, 4)::DECIMAL(18, 4)
           AS search_to_booking,
       round(100000 * sessions_with_booking // sessions * 0.00001, 4)::DECIMAL(18, 4) AS session_to_booking
FROM fct_sessions
GROUP BY country_code, device_type
