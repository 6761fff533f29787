SELECT CASE grouping(borough, data_year) WHEN 0 THEN 'month' WHEN 1 THEN 'borough' ELSE 'all' END
           AS level,
       borough, data_year, data_month,
       count(*) AS total_trips,
       sum(total_amount) AS total_revenue,
       avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes
FROM (
    SELECT valid_trips.*, coalesce(borough, 'Unknown') AS borough
    FROM valid_trips
    LEFT JOIN taxi_zones ON locationid = pickup_location_id
)
GROUP BY GROUPING SETS ((borough, data_year, data_month), (borough), ())
HAVING count(*) > 0
