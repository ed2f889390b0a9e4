-- What consumers read after the full build, and after the daily run.
SELECT * FROM (
    SELECT 1, model, row_count, if(model = 'dim_exchange_rates', NULL, row_count), amount_brl
    FROM warehouse_full_build WHERE layer LIKE 'marts%'
    UNION ALL SELECT 2, 'dim_exchange_rates', count(*), NULL, NULL FROM dim_exchange_rates
    UNION ALL SELECT 2, 'dim_dates', count(*), count(*), NULL FROM dim_dates_after_load
    UNION ALL SELECT 2, 'dim_users', count(*), count(*), NULL FROM dim_users_after_load
    UNION ALL SELECT 2, 'dim_partners', count(*), count(*), NULL FROM dim_partners
    UNION ALL SELECT 2, 'fct_bookings', count(*), count(*), ifnull(sum(total_amount_brl_amt), 0)
    FROM fct_bookings_incremental
    UNION ALL SELECT 2, 'fct_sessions', count(*), count(*), ifnull(sum(total_revenue_amt), 0)
    FROM fct_sessions_incremental
    UNION ALL SELECT 2, 'mart_funnel', count(*), count(*), ifnull(sum(total_revenue_amt), 0)
    FROM warehouse_incremental_run
) AS found (delivery, model, row_count, distinct_keys, amount_brl)
