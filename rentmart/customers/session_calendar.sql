-- Every day from the first to the last session of a known user.
SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS dt_date FROM user_events WHERE is_session
