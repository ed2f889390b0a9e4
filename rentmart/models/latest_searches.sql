-- The latest version of each search, valid or not.
SELECT DISTINCT * FROM raw_searches QUALIFY searched_at = max(searched_at) OVER (PARTITION BY search_id)
