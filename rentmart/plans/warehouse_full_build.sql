-- Row counts and BRL totals of all models.
SELECT model,
       CASE model[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' WHEN 'mar' THEN 'marts_analytics'
           ELSE 'marts_core' END AS layer,
       CASE model[:3] WHEN 'stg' THEN 'view' WHEN 'fct' THEN 'incremental' ELSE 'table' END AS materialized,
       row_count, amount_brl
FROM (
    SELECT 'stg_partners', count(*), NULL FROM stg_partners
    UNION ALL SELECT 'stg_sessions', count(*), NULL FROM stg_sessions
    UNION ALL SELECT 'stg_searches', count(*), NULL FROM stg_searches
    UNION ALL SELECT 'stg_bookings', count(*), NULL FROM stg_bookings
    UNION ALL SELECT 'stg_cancellations', count(*), NULL FROM stg_cancellations
    UNION ALL SELECT 'int_partners', count(*), NULL FROM int_partners
    UNION ALL SELECT 'int_valid_sessions', count(*), NULL FROM int_valid_sessions
    UNION ALL SELECT 'int_valid_searches', count(*), NULL FROM int_valid_searches
    UNION ALL SELECT 'int_valid_bookings', count(*), ifnull(sum(total_amount_brl_amt), 0) FROM int_valid_bookings
    UNION ALL SELECT 'int_cancellations', count(*), NULL FROM int_cancellations
    UNION ALL SELECT 'dim_exchange_rates', count(*), NULL FROM dim_exchange_rates
    UNION ALL SELECT 'dim_dates', count(*), NULL FROM dim_dates
    UNION ALL SELECT 'dim_users', count(*), NULL FROM dim_users
    UNION ALL SELECT 'dim_partners', count(*), NULL FROM dim_partners
    UNION ALL SELECT 'fct_bookings', count(*), ifnull(sum(total_amount_brl_amt), 0) FROM fct_bookings
    UNION ALL SELECT 'fct_sessions', count(*), ifnull(sum(total_revenue_amt), 0) FROM fct_sessions
    UNION ALL SELECT 'mart_funnel', count(*), ifnull(sum(total_revenue_amt), 0) FROM mart_funnel
) AS totals (model, row_count, amount_brl)
