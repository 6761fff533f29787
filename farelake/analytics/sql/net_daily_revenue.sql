-- The n-th of several equal trips is cancelled if its charge has at least n refunds.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY charge) AS copy_no
    FROM (
        SELECT pickup_date, total_amount,
               (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
                dropoff_location_id, fare_amount, total_amount) AS charge
        FROM valid_trips
    )
),
refunded AS (
    SELECT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, -fare_amount, -total_amount) AS charge,
           count(*) AS refunds
    FROM conformed_fact
    WHERE fare_amount < 0
    GROUP BY ALL
)
SELECT pickup_date,
       count(*) AS total_trips,
       count(*) FILTER (copy_no <= refunds) AS cancelled_trips,
       coalesce(sum(total_amount), 0) AS gross_revenue,
       coalesce(sum(total_amount) FILTER (copy_no > coalesce(refunds, 0)), 0) AS net_revenue
FROM numbered
LEFT JOIN refunded ON numbered.charge IS NOT DISTINCT FROM refunded.charge
GROUP BY pickup_date
