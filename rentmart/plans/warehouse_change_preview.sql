-- What merging the rate feed would do to each model that depends on the rates.
WITH old AS (SELECT * FROM rate_dependent_rows), new AS (SELECT * FROM rate_dependent_rows_after_change),
removed AS (SELECT * FROM old EXCEPT ALL SELECT * FROM new), added AS (SELECT * FROM new EXCEPT ALL SELECT * FROM old)
SELECT name AS model,
       (SELECT count(*) FROM old WHERE model = name) AS rows_before,
       (SELECT count(*) FROM new WHERE model = name) AS rows_after,
       (SELECT count(*) FROM removed WHERE model = name) AS rows_removed,
       (SELECT count(*) FROM added WHERE model = name) AS rows_added,
       ifnull((SELECT sum(amount) FROM old WHERE model = name), if_none) AS amount_brl_before,
       ifnull((SELECT sum(amount) FROM new WHERE model = name), if_none) AS amount_brl_after,
       (SELECT failing_rows FROM warehouse_test_run WHERE model = name) AS failing_rows_before,
       (SELECT failing_rows FROM warehouse_test_run_after_change WHERE model = name) AS failing_rows_after
FROM (
    VALUES ('dim_exchange_rates', NULL), ('int_valid_bookings', 0), ('fct_bookings', 0), ('fct_sessions', 0),
           ('mart_funnel', 0)
) AS affected (name, if_none)
