WITH arrivals AS (
    SELECT date_trunc('month', pickup_date)::DATE AS month_start,
           greatest(date_diff('month', pickup_date, make_date(data_year, data_month, 1)), 0)
               ::INTEGER AS months_late,
           count(*) AS added_trips,
           sum(coalesce(total_amount, 0)) AS added_revenue
    FROM valid_trips
    WHERE pickup_date IS NOT NULL
    GROUP BY ALL
)
SELECT own.*,
       sum(other.added_revenue) FILTER (other.months_late <= own.months_late) AS revenue_so_far,
       sum(other.added_trips) FILTER (other.months_late <= own.months_late)
           / sum(other.added_trips) AS share_of_trips_known
FROM arrivals AS own
JOIN arrivals AS other ON other.month_start = own.month_start
GROUP BY ALL
