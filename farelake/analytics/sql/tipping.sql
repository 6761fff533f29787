SELECT payment_type, pickup_hour,
       count(*) AS total_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_hour) AS hour_share,
       count(*) FILTER (tip_amount > 0) AS tipped_trips,
       avg((tip_amount > 0)::INTEGER) AS tipped_share,
       sum(tip_amount) AS total_tips,
       sum(tip_amount) FILTER (tip_amount > 0) / sum(fare_amount) FILTER (tip_amount > 0)
           AS tip_rate
FROM valid_trips
GROUP BY payment_type, pickup_hour
