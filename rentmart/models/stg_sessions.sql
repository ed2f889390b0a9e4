-- The latest human version of each session.
SELECT session_id, user_id,
       lower(channel) AS channel_name,
       lower(device) AS device_type,
       upper(country) AS country_code,
       false AS is_bot_flag,
       started_at AS tsp_started,
       ended_at AS tsp_ended,
       page_views AS page_views_qty,
       ifnull(utm_source, 'unknown') AS utm_source,
       ifnull(utm_campaign, 'unknown') AS utm_campaign
FROM (SELECT DISTINCT * FROM raw_sessions WHERE NOT is_bot)
QUALIFY started_at = max(started_at) OVER (PARTITION BY session_id)
