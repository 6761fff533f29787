WITH routes AS (
    SELECT pickup_location_id, dropoff_location_id,
           count(*) AS total_trips,
           sum(total_amount) AS total_revenue,
           avg(fare_amount) AS avg_fare,
           avg(trip_distance) AS avg_trip_distance,
           avg(trip_duration_minutes) AS avg_trip_duration_minutes
    FROM valid_trips
    WHERE has_route
    GROUP BY pickup_location_id, dropoff_location_id
)
SELECT routes.pickup_location_id, routes.dropoff_location_id,
       origin.zone_name AS pickup_zone,
       destination.zone_name AS dropoff_zone,
       routes.* EXCLUDE (pickup_location_id, dropoff_location_id),
       coalesce(back.total_trips, 0) AS return_trips
FROM routes
LEFT JOIN taxi_zones AS origin ON origin.locationid = routes.pickup_location_id
LEFT JOIN taxi_zones AS destination ON destination.locationid = routes.dropoff_location_id
LEFT JOIN routes AS back
    ON back.pickup_location_id = routes.dropoff_location_id
   AND back.dropoff_location_id = routes.pickup_location_id
