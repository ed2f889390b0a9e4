-- The outcome of all data tests per model.
SELECT model, count(*) AS tests, count(*) FILTER (failures = 0) AS passed,
       count(*) FILTER (failures > 0 AND severity = 'warn') AS warned,
       tests - passed - warned AS failed,
       sum(failures)::BIGINT AS failing_rows,
       if(failed > 0, 'error', if(warned > 0, 'warn', 'pass')) AS status
FROM (SELECT * FROM dq_preparation_tests UNION ALL SELECT * FROM dq_core_tests UNION ALL SELECT * FROM dq_funnel_tests)
GROUP BY model
