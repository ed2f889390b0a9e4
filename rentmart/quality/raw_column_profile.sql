-- Nulls, distinct values and text lengths of every raw column.
WITH profiles AS (
    SELECT 'raw_partners' AS source_table, *
    FROM (UNPIVOT (SELECT {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)} FROM raw_partners)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_sessions' AS source_table, *
    FROM (UNPIVOT (SELECT {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)} FROM raw_sessions)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_searches' AS source_table, *
    FROM (UNPIVOT (SELECT {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)} FROM raw_searches)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_bookings' AS source_table, *
    FROM (UNPIVOT (SELECT {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)} FROM raw_bookings)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'raw_cancellations' AS source_table, *
    FROM (UNPIVOT (SELECT {kind: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)} FROM raw_cancellations)
          ON COLUMNS(*))
)
SELECT source_table,
       name AS column_name,
       len(cells) AS row_count,
       row_count - list_count(cells) AS null_count,
       null_count / nullif(row_count, 0) AS null_share,
       len(list_distinct(cells)) AS distinct_count,
       if(is_text, len(list_distinct([lower(trim(cell, ' ')) FOR cell IN cells])), NULL) AS distinct_normalised,
       if(is_text, list_max([length(cell) FOR cell IN cells]), NULL)::INT AS max_length
FROM (SELECT source_table, name, value.kind = 'VARCHAR' AS is_text, ifnull(value.cells, []) AS cells FROM profiles)
