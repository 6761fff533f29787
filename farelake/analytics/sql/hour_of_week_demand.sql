SELECT pickup_day_of_week, pickup_hour,
       count(fare_amount) AS total_trips,
       sum(total_amount) AS total_revenue,
       avg(revenue_per_mile) AS avg_revenue_per_mile,
       median(trip_distance / (duration_micros / 3.6e9)) FILTER (duration_micros > 0)
           AS median_speed_mph
FROM (
    SELECT (slot // 24)::INTEGER AS pickup_day_of_week, (slot % 24)::INTEGER AS pickup_hour
    FROM range(168) AS slots(slot)
)
LEFT JOIN valid_trips USING (pickup_day_of_week, pickup_hour)
GROUP BY pickup_day_of_week, pickup_hour
