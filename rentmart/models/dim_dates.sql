-- The calendar, which reaches as far as the data does.
WITH covered (day) AS (
    VALUES (DATE '2024-01-01'), (DATE '2026-12-30')
    UNION SELECT started_at::DATE FROM raw_sessions
    UNION SELECT booked_at::DATE FROM raw_bookings
)
SELECT day::DATE AS dt_date,
       year(day) AS nr_year,
       month(day) AS nr_month,
       dayofmonth(day) AS nr_day,
       strftime(day, '%Y-%m') AS ds_year_month,
       rpad(monthname(day), 9, ' ') AS ds_month_name,
       rpad(dayname(day), 9, ' ') AS ds_weekday_name,
       isodow(day) % 7 AS nr_weekday,
       isodow(day) > 5 AS fl_is_weekend
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) FROM covered) AS days (day)
