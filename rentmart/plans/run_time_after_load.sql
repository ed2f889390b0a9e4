-- The time of the run that follows the daily load.
SELECT TIMESTAMP '2025-04-02' AS moment
