WITH faults AS (
    SELECT data_year, data_month, vendor_id,
           duration_micros IS NULL AS untimed,
           (duration_micros <= 0 OR duration_micros > 6 * 3.6e9) IS TRUE AS mistimed,
           (duration_micros > 0 AND trip_distance / (duration_micros / 3.6e9) > 100) IS TRUE
               AS fast,
           (pickup_location_id IN (SELECT locationid FROM taxi_zones)
               AND dropoff_location_id IN (SELECT locationid FROM taxi_zones)) IS NOT TRUE AS lost,
           in_stored_month IS FALSE AS stray
    FROM valid_trips
)
SELECT data_year, data_month, vendor_id,
       count(*) AS total_trips,
       count(*) FILTER (untimed) AS missing_time,
       count(*) FILTER (mistimed) AS bad_duration,
       count(*) FILTER (fast) AS too_fast,
       count(*) FILTER (lost) AS unknown_location,
       count(*) FILTER (stray) AS stray_pickup,
       count(*) FILTER (NOT (untimed OR mistimed OR fast OR lost OR stray)) AS clean_trips,
       clean_trips / total_trips AS clean_share
FROM faults
GROUP BY data_year, data_month, vendor_id
