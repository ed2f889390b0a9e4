-- Latest searches whose rental dates are not inverted.
SELECT search_id, session_id,
       searched_at AS tsp_searched,
       pickup.name AS pickup_location_name,
       dropoff.name AS dropoff_location_name,
       pickup_date AS dt_pickup,
       dropoff_date AS dt_dropoff,
       lower(car_category) AS car_category_name,
       num_results AS results_qty,
       partner_id_clicked,
       price_shown AS price_shown_amt
FROM latest_searches
LEFT JOIN place_names AS pickup ON pickup.place = pickup_location
LEFT JOIN place_names AS dropoff ON dropoff.place = dropoff_location
WHERE (dropoff_date < pickup_date) IS NOT TRUE
