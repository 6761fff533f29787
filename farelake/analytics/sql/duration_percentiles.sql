SELECT pickup_location_id, dropoff_location_id,
       pickup_day_of_week IN (0, 6) AS is_weekend,
       count(*) AS total_trips,
       quantile_cont(trip_duration_minutes, 0.5) AS p50_minutes,
       quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes,
       quantile_cont(trip_duration_minutes, 0.99) AS p99_minutes
FROM valid_trips
WHERE has_route AND duration_micros > 0
GROUP BY ALL
