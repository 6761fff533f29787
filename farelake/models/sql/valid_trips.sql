-- Trips with a positive fare and distance, with the columns that the reports use.
SELECT vendorid AS vendor_id,
       tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
       trip_distance,
       pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id,
       payment_type,
       fare_amount,
       if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
       if(isnan(total_amount), NULL, total_amount) AS total_amount,
       if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7
           AS trip_duration_minutes,
       if(isnan(total_amount), NULL, total_amount) / trip_distance AS revenue_per_mile,
       if(isnan(tip_amount), NULL, tip_amount) > 0 AS tipped_amount,
       hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
       dayofweek(tpep_pickup_datetime)::INTEGER AS pickup_day_of_week,
       tpep_pickup_datetime::DATE AS pickup_date,
       epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS duration_micros,
       year(tpep_pickup_datetime) = data_year AND month(tpep_pickup_datetime) = data_month
           AS in_stored_month,
       pulocationid IS NOT NULL AND dolocationid IS NOT NULL AS has_route,
       if(isnan(cbd_congestion_fee), NULL, cbd_congestion_fee) AS cbd_congestion_fee,
       data_year,
       data_month
FROM yellow_taxi
WHERE fare_amount > 0 AND NOT isnan(fare_amount) AND trip_distance > 0 AND NOT isnan(trip_distance)
