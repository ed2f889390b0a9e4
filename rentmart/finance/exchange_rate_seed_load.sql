-- Every line of the rate feed, typed or rejected.
WITH split AS (
    SELECT line_id, list_transform(string_split(line, ','), lambda field:
               trim(if(field LIKE '"%"', field[2:-2], field), ' ')) AS fields
    FROM rate_feed_lines
    WHERE trim(line, ' ') <> '' AND line <> 'date_day,from_currency_code,to_currency_code,exchange_rate'
), judged AS (
    SELECT *, CASE
        WHEN len(fields) <> 4 THEN len(fields) || ' fields instead of 4'
        WHEN (try_cast(fields[1] AS DATE)::VARCHAR = fields[1] AND length(fields[1]) = 10) IS NOT TRUE
            THEN 'date_day is not a real date written yyyy-MM-dd'
        WHEN fields[2] NOT SIMILAR TO '[A-Za-z]{3}' THEN 'from_currency_code is not three letters'
        WHEN fields[3] NOT SIMILAR TO '[A-Za-z]{3}' THEN 'to_currency_code is not three letters'
        WHEN fields[4] NOT SIMILAR TO '[0-9]{1,12}([.][0-9]{1,6})?'
            THEN 'exchange_rate is not an unsigned number with at most six decimal places'
    END AS reject_reason
    FROM split
)
SELECT line_id,
       reject_reason IS NULL AS is_valid,
       if(is_valid, fields[1], NULL)::DATE AS date_day,
       if(is_valid, upper(fields[2]), NULL) AS from_currency_code,
       if(is_valid, upper(fields[3]), NULL) AS to_currency_code,
       if(is_valid, fields[4], NULL)::DECIMAL(18, 6) AS exchange_rate,
       reject_reason
FROM judged
