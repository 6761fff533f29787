SELECT decile,
       count(*) AS total_trips,
       min(revenue_per_mile) AS min_revenue_per_mile,
       max(revenue_per_mile) AS max_revenue_per_mile,
       sum(total_amount) AS total_revenue,
       avg(trip_distance) AS avg_trip_distance
FROM (
    SELECT *,
           (1 + 10 * (rank() OVER (ORDER BY revenue_per_mile) - 1) // count(*) OVER ())::INTEGER
               AS decile
    FROM valid_trips
    WHERE isfinite(revenue_per_mile)
)
GROUP BY decile
