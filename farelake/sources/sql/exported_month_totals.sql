SELECT data_year, data_month,
       count(*) AS row_count,
       count(if(isnan(fare_amount), NULL, fare_amount)) AS fare_count,
       count(store_and_fwd_flag) AS flag_count,
       sum(if(isnan(total_amount), NULL, total_amount)) AS stored_amount,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM yellow_taxi
GROUP BY data_year, data_month
