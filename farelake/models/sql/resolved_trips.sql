-- The star schema's facts with what its dimensions say about them, without their keys.
SELECT data_year, data_month, vendor_id, pickup_datetime, dropoff_datetime,
       pickup_date, pickup_day_of_week,
       pickup_location_id, origin.borough AS pickup_borough, origin.zone_name AS pickup_zone,
       dropoff_location_id, goal.borough AS dropoff_borough, goal.zone_name AS dropoff_zone,
       payment_type, trip_distance, fare_amount, tip_amount, total_amount
FROM valid_trips
LEFT JOIN taxi_zones AS origin ON origin.locationid = pickup_location_id
LEFT JOIN taxi_zones AS goal ON goal.locationid = dropoff_location_id
