-- Every spelling of a place and its normal form: a character is upper case unless it follows a letter or digit.
SELECT place,
       array_to_string(list_transform(range(1, length(place) + 1), lambda i:
           if(i > 1 AND regexp_matches(place[i - 1], '[\pL\pN]'), lower(place[i]), upper(place[i]))), '') AS name
FROM (
    SELECT pickup_location AS place FROM raw_searches
    UNION SELECT dropoff_location FROM raw_searches
    UNION SELECT pickup_location FROM raw_bookings
)
