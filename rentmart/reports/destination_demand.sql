-- The ten most searched pickup places per month of travel.
SELECT date_trunc('month', dt_pickup)::DATE AS pickup_month,
       pickup_location_name,
       (row_number() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC, pickup_location_name))::INT AS demand_rank,
       count(*) AS nr_searches, count(DISTINCT session_id) AS nr_sessions,
       count(*) FILTER (dropoff_location_name <> pickup_location_name) / count(*) AS one_way_share,
       count(*) FILTER (results_qty = 0) AS nr_without_results,
       avg(dt_dropoff - dt_pickup) AS avg_rental_days,
       median(price_shown_amt::DOUBLE) AS median_price
FROM int_valid_searches
GROUP BY pickup_month, pickup_location_name
QUALIFY demand_rank <= 10
