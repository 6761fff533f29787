WITH daily AS (
    SELECT pickup_location_id, pickup_date,
           count(*) AS total_trips,
           sum(coalesce(total_amount, 0)) AS total_revenue
    FROM valid_trips
    WHERE pickup_location_id IS NOT NULL AND pickup_date IS NOT NULL
    GROUP BY pickup_location_id, pickup_date
)
SELECT own.*,
       sum(other.total_revenue) FILTER (own.pickup_date - other.pickup_date < 7) AS revenue_7d,
       sum(other.total_revenue) FILTER (other.pickup_date >= date_trunc('month', own.pickup_date))
           AS revenue_month_to_date,
       sum(other.total_revenue) FILTER (own.pickup_date - other.pickup_date = 7)
           AS revenue_week_before
FROM daily AS own
JOIN daily AS other
    ON other.pickup_location_id = own.pickup_location_id
   AND own.pickup_date - other.pickup_date BETWEEN 0 AND 31
GROUP BY ALL
