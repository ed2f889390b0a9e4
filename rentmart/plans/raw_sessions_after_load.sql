-- The sessions after the daily load.
SELECT * FROM raw_sessions ANTI JOIN next_sessions USING (session_id)
UNION ALL SELECT * FROM next_sessions
