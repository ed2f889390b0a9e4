-- The cancellations after the daily load.
SELECT * FROM raw_cancellations ANTI JOIN next_cancellations USING (cancellation_id)
UNION ALL SELECT * FROM next_cancellations
