-- Groups of users connected by booking in one another's sessions.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([b.user_id, s.user_id]) AS user_id,
           unnest([s.user_id, b.user_id]) AS other
    FROM stg_bookings AS b JOIN stg_sessions AS s USING (session_id)
    WHERE b.user_id <> s.user_id
), reachable AS (
    SELECT user_id, user_id AS origin FROM links
    UNION SELECT other, origin FROM reachable JOIN links USING (user_id) WHERE origin < other
), members AS (
    SELECT user_id, min(origin) AS group_id, (SELECT count(*) FROM links WHERE user_id = r.user_id) AS nr_linked_users,
           (SELECT count(*) FROM stg_bookings WHERE user_id = r.user_id) AS nr_bookings
    FROM reachable AS r GROUP BY user_id
)
SELECT user_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       nr_linked_users,
       (sum(nr_bookings) OVER (PARTITION BY group_id))::BIGINT AS group_bookings
FROM members
