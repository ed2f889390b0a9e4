-- The funnel with all subtotals and exact distinct users.
SELECT grouping(month_start, channel_name, device_type, country_code)::INT AS rolled_up,
       month_start, channel_name, device_type, country_code,
       count(*) AS nr_sessions,
       count(DISTINCT user_id) AS nr_users,
       sum(has_search_flag)::BIGINT AS nr_sessions_with_search,
       sum(is_converted_session)::BIGINT AS nr_converted_sessions,
       sum(total_revenue_amt) AS total_revenue_amt,
       avg(is_converted_session) AS conversion_rate
FROM (SELECT *, date_trunc('month', dt_session)::DATE AS month_start FROM fct_sessions)
GROUP BY CUBE (month_start, channel_name, device_type, country_code)
HAVING count(*) > 0
