SELECT *, failures = 0 AS passed
FROM (
    SELECT unnest(['known_payment_type', 'known_pickup_location', 'known_dropoff_location',
                   'has_passengers', 'dropoff_not_before_pickup', 'tip_not_negative',
                   'total_covers_fare']) AS rule,
           count(*) AS rows_tested,
           unnest([
               count(*) FILTER (payment_type NOT IN (0, 1, 2, 3, 4, 5)),
               count(pickup_location_id) - count(origin.locationid),
               count(dropoff_location_id) - count(destination.locationid),
               count(*) FILTER (passenger_count < 1),
               count(*) FILTER (duration_micros < 0),
               count(*) FILTER (tip_amount < 0),
               count(*) FILTER (total_amount < fare_amount)
           ]) AS failures
    FROM valid_trips
    LEFT JOIN taxi_zones AS origin ON origin.locationid = pickup_location_id
    LEFT JOIN taxi_zones AS destination ON destination.locationid = dropoff_location_id
)
