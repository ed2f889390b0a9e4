-- When the stream has been read to its end, the clean table is the staged one.
SELECT * FROM stg_searches
