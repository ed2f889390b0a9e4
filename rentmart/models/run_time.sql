-- The time of the first run.
SELECT TIMESTAMP '2025-04-01' AS moment
