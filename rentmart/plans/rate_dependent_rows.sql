-- Every row of the models that depend on the exchange rates, as text without its doubles.
SELECT 'dim_exchange_rates' AS model, to_json(r)::TEXT AS whole, NULL AS amount FROM dim_exchange_rates AS r
UNION ALL SELECT 'int_valid_bookings', to_json(r)::TEXT, total_amount_brl_amt FROM int_valid_bookings AS r
UNION ALL SELECT 'fct_bookings', to_json(r)::TEXT, total_amount_brl_amt FROM fct_bookings AS r
UNION ALL SELECT 'fct_sessions', to_json(r)::TEXT, total_revenue_amt FROM fct_sessions AS r
UNION ALL SELECT 'mart_funnel', to_json(r)::TEXT, total_revenue_amt
FROM (SELECT COLUMNS('^(dt|channel|device|country|nr|total)_') FROM mart_funnel) AS r
