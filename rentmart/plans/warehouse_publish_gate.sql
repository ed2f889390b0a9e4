-- The decision on each mart when nothing was published before.
SELECT model, row_count,
       failed AS failed_tests,
       warned AS warned_tests,
       share AS high_value_share,
       if(share >= 0.02, 'quarantined', if(status = 'pass', 'published', 'blocked')) AS decision,
       if(decision = 'published', row_count, 0) AS published_rows
FROM warehouse_full_build
JOIN warehouse_test_run USING (model)
LEFT JOIN (SELECT 'fct_bookings' AS model, avg(is_high_value_booking) AS share FROM fct_bookings) USING (model)
WHERE layer LIKE 'marts%'
