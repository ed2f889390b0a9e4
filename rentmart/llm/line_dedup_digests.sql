WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
),
numbered AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
),
with_keys AS (
    SELECT *,
        translate(
            trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS line_key
    FROM numbered
),
judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS is_dropped FROM with_keys
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
