WITH partnered AS (
    SELECT pickup_location_id,
           count(*) OVER (
               PARTITION BY pickup_location_id, dropoff_location_id ORDER BY pickup_datetime
               RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 5 MINUTE FOLLOWING
           ) - 1 AS partners
    FROM (
        SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime,
                        pickup_location_id, dropoff_location_id
        FROM valid_trips
        WHERE has_route AND pickup_datetime IS NOT NULL
    )
)
SELECT pickup_location_id,
       count(*) AS rides,
       count(*) FILTER (partners > 0) AS shareable_rides,
       (sum(partners) // 2)::BIGINT AS ride_pairs,
       avg((partners > 0)::INTEGER) AS shareable_share
FROM partnered
GROUP BY pickup_location_id
