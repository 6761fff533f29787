WITH levels AS (
    SELECT instant,
           count(*) FILTER (step = 1) AS started,
           sum(sum(step)) OVER (ORDER BY instant) AS under_way
    FROM (
        SELECT unnest([pickup_date::TIMESTAMP, pickup_datetime, dropoff_datetime]) AS instant,
               unnest([0, 1, -1]) AS step
        FROM valid_trips
        WHERE duration_micros > 0
    )
    GROUP BY instant
)
SELECT instant::DATE AS pickup_date,
       sum(started)::BIGINT AS trips_started,
       max(under_way)::BIGINT AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
GROUP BY pickup_date
HAVING trips_started > 0
