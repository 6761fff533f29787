SELECT pickup_location_id,
       count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes
FROM valid_trips
GROUP BY pickup_location_id
