WITH traced AS (SELECT * FROM valid_trips WHERE has_route AND duration_micros >= 0),
waits AS (
    SELECT ending.dropoff_location_id,
           hour(ending.dropoff_datetime)::INTEGER AS dropoff_hour,
           (epoch_us(starting.pickup_datetime) - epoch_us(ending.dropoff_datetime)) / 6e7 AS waited
    FROM traced AS ending
    ASOF LEFT JOIN traced AS starting
        ON starting.pickup_location_id = ending.dropoff_location_id
       AND ending.dropoff_datetime < starting.pickup_datetime
)
SELECT dropoff_location_id, dropoff_hour,
       count(*) AS dropoffs,
       count(*) FILTER (waited <= 60) AS matched_dropoffs,
       avg(waited) FILTER (waited <= 60) AS avg_wait_minutes,
       max(waited) FILTER (waited <= 60) AS max_wait_minutes
FROM waits
GROUP BY dropoff_location_id, dropoff_hour
