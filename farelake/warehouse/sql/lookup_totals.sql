WITH airports AS (SELECT locationid FROM taxi_zones WHERE service_zone = 'Airports'),
matches AS (
    SELECT 'pickup_time' AS lookup, * FROM yellow_taxi
    WHERE tpep_pickup_datetime >= '2024-12-28' AND tpep_pickup_datetime < '2025-01-01'
    UNION ALL
    SELECT 'pickup_location', * FROM yellow_taxi WHERE pulocationid IN (FROM airports)
    UNION ALL
    SELECT 'dropoff_location', * FROM yellow_taxi WHERE dolocationid IN (FROM airports)
    UNION ALL
    SELECT 'payment_type', * FROM yellow_taxi WHERE payment_type = 3
    UNION ALL
    SELECT 'month', * FROM yellow_taxi WHERE data_year = 2025 AND data_month = 1
)
SELECT lookup,
       count(data_year) AS row_count,
       sum(if(isnan(trip_distance), NULL, trip_distance)) AS total_distance,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup
FROM unnest(['pickup_time', 'pickup_location', 'dropoff_location', 'payment_type', 'month'])
    AS lookups(lookup)
LEFT JOIN matches USING (lookup)
GROUP BY lookup
