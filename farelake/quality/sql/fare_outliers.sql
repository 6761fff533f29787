WITH fares AS (
    SELECT pickup_location_id, dropoff_location_id, vendor_id, pickup_datetime,
           round(fare_amount * 100)::BIGINT AS fare_cents
    FROM valid_trips
    WHERE has_route AND isfinite(fare_amount)
),
quartiles AS (
    SELECT pickup_location_id, dropoff_location_id,
           list(fare_cents ORDER BY fare_cents)[ceil(count(*) / 4)::BIGINT] AS q1_cents,
           list(fare_cents ORDER BY fare_cents)[ceil(3 * count(*) / 4)::BIGINT] AS q3_cents
    FROM fares
    GROUP BY pickup_location_id, dropoff_location_id
    HAVING count(*) >= 10
)
SELECT *
FROM fares
JOIN quartiles USING (pickup_location_id, dropoff_location_id)
WHERE fare_cents NOT BETWEEN q1_cents - 3 * (q3_cents - q1_cents)
                         AND q3_cents + 3 * (q3_cents - q1_cents)
