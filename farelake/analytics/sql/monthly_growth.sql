WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY total_trips DESC)::INTEGER AS trip_rank
    FROM (
        SELECT pickup_location_id, date_trunc('month', pickup_date)::DATE AS month_start,
               count(*) AS total_trips
        FROM valid_trips
        WHERE pickup_location_id IS NOT NULL AND pickup_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT own.*,
       previous.total_trips AS previous_trips,
       previous.trip_rank AS previous_rank,
       (own.total_trips - previous.total_trips) / previous.total_trips AS growth
FROM ranked AS own
LEFT JOIN ranked AS previous
    ON previous.pickup_location_id = own.pickup_location_id
   AND previous.month_start + INTERVAL 1 MONTH = own.month_start
