WITH calendar AS (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE
               AS pickup_date
    FROM (SELECT DISTINCT make_date(data_year, data_month, 1) AS first_day FROM yellow_taxi)
),
volumes AS (
    SELECT pickup_date, count(fare_amount) AS total_trips
    FROM calendar
    LEFT JOIN valid_trips USING (pickup_date)
    GROUP BY pickup_date
)
SELECT own.pickup_date, own.total_trips,
       CASE WHEN count(earlier.total_trips) >= 3 THEN median(earlier.total_trips::DOUBLE) END
           AS baseline,
       CASE WHEN own.total_trips < 0.5 * baseline THEN 'low'
            WHEN own.total_trips > 1.5 * baseline THEN 'high'
            WHEN baseline IS NOT NULL THEN 'normal' END AS verdict
FROM volumes AS own
LEFT JOIN volumes AS earlier ON own.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
GROUP BY own.pickup_date, own.total_trips
