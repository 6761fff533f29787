SELECT pickup_date,
       count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes,
       sum(tip_amount) AS total_tips
FROM valid_trips
GROUP BY pickup_date
