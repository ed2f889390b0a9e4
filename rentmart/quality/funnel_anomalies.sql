-- Daily figures of a channel that lie more than three deviations from those of its 28 days before.
WITH figures AS (
    UNPIVOT (SELECT * FROM mart_funnel) ON nr_sessions, nr_total_searches, nr_sessions_with_valid_booking
    INTO NAME measure VALUE amount
), days AS (
    SELECT channel_name, measure,
           unnest(generate_series(min(dt_date), (SELECT max(dt_date) FROM figures), INTERVAL 1 DAY))::DATE AS dt_date
    FROM figures
    GROUP BY channel_name, measure
), series AS (
    SELECT channel_name, measure, dt_date, sum(amount)::BIGINT AS value
    FROM (SELECT channel_name, measure, dt_date, amount FROM figures UNION ALL SELECT *, 0 FROM days)
    GROUP BY ALL
)
SELECT day.channel_name, day.dt_date, day.measure, day.value,
       avg(earlier.value) AS baseline_mean,
       stddev_pop(earlier.value) AS baseline_std,
       (day.value - baseline_mean) / greatest(baseline_std, 1) AS z_score
FROM series AS day
JOIN series AS earlier
  ON earlier.channel_name IS NOT DISTINCT FROM day.channel_name
 AND earlier.measure = day.measure
 AND day.dt_date - earlier.dt_date BETWEEN 1 AND 28
GROUP BY day.channel_name, day.dt_date, day.measure, day.value
HAVING count(*) = 28 AND abs(z_score) > 3 + 1e-9
