SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM (
    SELECT vendorid AS vendor_id,
           lag(tpep_pickup_datetime) OVER (PARTITION BY vendorid ORDER BY tpep_pickup_datetime)
               AS gap_start,
           tpep_pickup_datetime AS gap_end
    FROM yellow_taxi
    WHERE vendorid IS NOT NULL
      AND year(tpep_pickup_datetime) = data_year AND month(tpep_pickup_datetime) = data_month
)
WHERE gap_end > gap_start + INTERVAL 6 HOUR
