WITH timed AS (
    SELECT *,
           CASE WHEN pickup_date < '2025-01-05' THEN 'before' ELSE 'after' END AS period,
           coalesce(cbd_congestion_fee, 0) AS fee
    FROM valid_trips
    WHERE has_route AND duration_micros > 0
),
kept AS (
    SELECT pickup_location_id, dropoff_location_id,
           avg((fee > 0)::INTEGER) FILTER (period = 'after') > 0.5 AS charged
    FROM timed
    GROUP BY pickup_location_id, dropoff_location_id
    HAVING count(DISTINCT period) = 2
)
SELECT charged, period,
       count(DISTINCT (pickup_location_id, dropoff_location_id)) AS routes,
       count(*) AS total_trips,
       sum(fee) AS total_fees,
       avg(total_amount) AS avg_total_amount,
       median(trip_duration_minutes / trip_distance) AS median_minutes_per_mile
FROM timed
JOIN kept USING (pickup_location_id, dropoff_location_id)
GROUP BY charged, period
