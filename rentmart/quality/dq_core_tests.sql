-- Offending rows per data test of the dimensions and facts.
SELECT model,
       result[1] AS column_name,
       result[2] AS test,
       result[3] AS severity,
       result[4] AS failures
FROM (
    SELECT 'dim_dates', unnest([
        ('dt_date', 'unique', 'error', count(*) FILTER (copies > 1 AND dt_date IS NOT NULL)),
        ('dt_date', 'not_null', 'error', count(*) FILTER (dt_date IS NULL))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY dt_date) AS copies FROM dim_dates)
    UNION ALL
    SELECT 'dim_partners', unnest([
        ('partner_id', 'unique', 'error', count(*) FILTER (copies > 1 AND partner_id IS NOT NULL)),
        ('partner_id', 'not_null', 'error', count(*) FILTER (partner_id IS NULL))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY partner_id) AS copies FROM dim_partners)
    UNION ALL
    SELECT 'dim_exchange_rates', unnest([
        ('date_day', 'not_null', 'error', count(*) FILTER (date_day IS NULL)),
        ('from_currency_code', 'not_null', 'error', count(*) FILTER (from_currency_code IS NULL)),
        ('to_currency_code', 'not_null', 'error', count(*) FILTER (to_currency_code IS NULL)),
        ('exchange_rate', 'not_null', 'error', count(*) FILTER (exchange_rate IS NULL)),
        ('to_currency_code', 'accepted_values', 'error', count(*) FILTER (to_currency_code <> 'BRL')),
        ('exchange_rate', 'between', 'error', count(*) FILTER (exchange_rate < 0))
    ]) FROM dim_exchange_rates
    UNION ALL
    SELECT 'dim_users', unnest([
        ('user_id', 'unique', 'error', count(*) FILTER (copies > 1 AND user_id IS NOT NULL)),
        ('user_id', 'not_null', 'error', count(*) FILTER (user_id IS NULL)),
        ('first_country', 'not_null', 'error', count(*) FILTER (first_country IS NULL)),
        ('first_device', 'accepted_values', 'error',
            count(*) FILTER (first_device NOT IN ('desktop', 'mobile', 'tablet', 'unknown'))),
        ('first_channel', 'accepted_values', 'error',
            count(*) FILTER (first_channel NOT IN ('google_cpc', 'direct', 'affiliate', 'unknown')))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS copies FROM dim_users)
    UNION ALL
    SELECT 'fct_bookings', unnest([
        ('booking_id', 'unique', 'error', count(*) FILTER (copies > 1 AND booking_id IS NOT NULL)),
        ('booking_id', 'not_null', 'error', count(*) FILTER (booking_id IS NULL)),
        ('is_missing_fx_rate_flag', 'accepted_values', 'warn', count(*) FILTER (is_missing_fx_rate_flag)),
        ('gross_revenue_amt', 'between', 'error', count(*) FILTER (gross_revenue_amt < 0)),
        ('commission_revenue_amt', 'between', 'error', count(*) FILTER (commission_revenue_amt < 0)),
        ('gross_revenue_brl_amt', 'between', 'error', count(*) FILTER (gross_revenue_brl_amt < 0)),
        ('commission_revenue_brl_amt', 'between', 'error', count(*) FILTER (commission_revenue_brl_amt < 0)),
        ('session_id', 'relationships', 'error',
            count(*) FILTER (session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM fct_sessions))),
        ('user_id', 'relationships', 'error',
            count(*) FILTER (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users))),
        ('partner_id', 'relationships', 'error',
            count(*) FILTER (partner_id IS NOT NULL AND partner_id NOT IN (SELECT partner_id FROM dim_partners)))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY booking_id) AS copies FROM fct_bookings)
    UNION ALL
    SELECT 'fct_sessions', unnest([
        ('session_id', 'unique', 'error', count(*) FILTER (copies > 1 AND session_id IS NOT NULL)),
        ('session_id', 'not_null', 'error', count(*) FILTER (session_id IS NULL)),
        ('channel_name', 'accepted_values', 'warn',
            count(*) FILTER (channel_name NOT IN ('google_cpc', 'direct', 'affiliate', 'unknown'))),
        ('user_id', 'relationships', 'error',
            count(*) FILTER (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users)))
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY session_id) AS copies FROM fct_sessions)
) AS results (model, result)
