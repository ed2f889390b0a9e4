-- Offending rows per data test of the funnel mart.
SELECT model,
       result[1] AS column_name,
       result[2] AS test,
       result[3] AS severity,
       result[4] AS failures
FROM (
    SELECT 'mart_funnel', unnest([
        ('dt_date', 'unique_combination', 'error', count(*) FILTER (copies > 1)),
        ('dt_date', 'not_null', 'error', count(*) FILTER (dt_date IS NULL)),
        ('channel_name', 'not_null', 'error', count(*) FILTER (channel_name IS NULL)),
        ('device_type', 'not_null', 'error', count(*) FILTER (device_type IS NULL)),
        ('country_code', 'not_null', 'error', count(*) FILTER (country_code IS NULL)),
        ('nr_sessions', 'not_null', 'error', count(*) FILTER (nr_sessions IS NULL)),
        ('nr_sessions_with_search', 'not_null', 'error', count(*) FILTER (nr_sessions_with_search IS NULL)),
        ('nr_sessions_with_booking', 'not_null', 'error', count(*) FILTER (nr_sessions_with_booking IS NULL)),
        ('nr_sessions_with_valid_booking', 'not_null', 'error',
            count(*) FILTER (nr_sessions_with_valid_booking IS NULL)),
        ('nr_total_searches', 'not_null', 'error', count(*) FILTER (nr_total_searches IS NULL)),
        ('total_revenue_amt', 'not_null', 'error', count(*) FILTER (total_revenue_amt IS NULL)),
        ('device_type', 'accepted_values', 'warn',
            count(*) FILTER (device_type NOT IN ('desktop', 'mobile', 'tablet', 'unknown'))),
        ('search_rate', 'between', 'error', count(*) FILTER (search_rate NOT BETWEEN 0 AND 1)),
        ('booking_rate', 'between', 'error', count(*) FILTER (booking_rate NOT BETWEEN 0 AND 1)),
        ('search_to_booking_rate', 'between', 'error', count(*) FILTER (search_to_booking_rate NOT BETWEEN 0 AND 1)),
        ('nr_sessions', 'greater', 'error', count(*) FILTER (nr_sessions <= nr_sessions_with_search)),
        ('nr_sessions_with_search', 'greater', 'error',
            count(*) FILTER (nr_sessions_with_search <= nr_sessions_with_booking))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY dt_date, channel_name, device_type, country_code) AS copies
             FROM mart_funnel)
) AS results (model, result)
