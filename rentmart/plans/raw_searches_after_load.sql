-- The searches after the daily load.
SELECT * FROM raw_searches ANTI JOIN next_searches USING (search_id)
UNION ALL SELECT * FROM next_searches
