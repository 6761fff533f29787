SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       pickup_location_id, dropoff_location_id, payment_type,
       fare_amount, tip_amount, total_amount, congestion_surcharge,
       trip_duration_minutes, revenue_per_mile, tipped_amount, pickup_hour, pickup_day_of_week
FROM valid_trips
