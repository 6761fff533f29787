SELECT column_name, rows_tested, rows_tested - filled AS failures, rows_tested = filled AS passed
FROM (
    SELECT count(*) AS rows_tested,
           unnest(['vendor_id', 'pickup_datetime', 'fare_amount', 'trip_distance',
                   'pickup_location_id', 'dropoff_location_id']) AS column_name,
           unnest([count(vendor_id), count(pickup_datetime), count(fare_amount),
                   count(trip_distance), count(pickup_location_id), count(dropoff_location_id)])
               AS filled
    FROM valid_trips
)
