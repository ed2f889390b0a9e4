-- Clicks, bookings and the bookings credited to a click, per partner.
WITH credits AS (
    SELECT DISTINCT ON (booking_id) partner_id,
           search_id,
           (epoch_us(tsp_booked) - epoch_us(tsp_searched)) / 1e6 AS wait
    FROM stg_bookings AS b
    LEFT JOIN int_valid_searches AS c
        ON c.session_id = b.session_id AND partner_id_clicked = partner_id AND tsp_searched <= tsp_booked
    ORDER BY tsp_searched DESC, search_id
)
SELECT p.partner_id, nr_clicks,
       count(c.partner_id) AS nr_bookings,
       count(search_id) AS nr_credited_bookings,
       count(DISTINCT search_id) AS nr_converting_clicks,
       nr_converting_clicks / nullif(nr_clicks, 0) AS click_conversion_rate,
       avg(wait) AS avg_seconds_to_book
FROM (
    SELECT partner_id, (SELECT count(*) FROM int_valid_searches WHERE partner_id_clicked = partner_id) AS nr_clicks
    FROM stg_partners
) AS p
LEFT JOIN credits AS c ON c.partner_id = p.partner_id
GROUP BY p.partner_id, nr_clicks
