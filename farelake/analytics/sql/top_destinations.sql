SELECT pickup_location_id, pickup_hour,
       row_number() OVER (origin ORDER BY count(*) DESC, dropoff_location_id)::INTEGER
           AS destination_rank,
       dropoff_location_id,
       count(*) AS total_trips,
       count(*) / sum(count(*)) OVER origin AS trip_share
FROM valid_trips
WHERE has_route AND pickup_datetime IS NOT NULL
GROUP BY pickup_location_id, pickup_hour, dropoff_location_id
WINDOW origin AS (PARTITION BY pickup_location_id, pickup_hour)
QUALIFY destination_rank <= 3
