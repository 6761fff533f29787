WITH samples AS (
    SELECT *
    FROM (
        SELECT make_date(data_year, data_month, 1) AS stored_month,
               unnest(['fare_amount', 'total_amount', 'trip_distance', 'duration']) AS measure,
               unnest([fare_amount, total_amount, trip_distance, duration_micros]) AS x
        FROM valid_trips
    )
    WHERE x IS NOT NULL
),
pairs AS (
    SELECT measure, stored_month AS own, count(*) AS value_count,
           lag(stored_month) OVER in_order AS previous,
           lag(count(*)) OVER in_order AS previous_count
    FROM samples
    GROUP BY measure, stored_month
    WINDOW in_order AS (PARTITION BY measure ORDER BY stored_month)
),
gaps AS (
    SELECT measure, own, previous, value_count,
           sum((stored_month = own)::INTEGER) OVER up_to_x / value_count
               - sum((stored_month = previous)::INTEGER) OVER up_to_x / previous_count AS gap
    FROM pairs
    JOIN samples USING (measure)
    WHERE previous IS NOT NULL AND stored_month IN (own, previous)
    WINDOW up_to_x AS (PARTITION BY measure, own ORDER BY x)
)
SELECT measure,
       year(own)::INTEGER AS data_year,
       month(own)::INTEGER AS data_month,
       year(previous)::INTEGER AS previous_year,
       month(previous)::INTEGER AS previous_month,
       value_count,
       max(abs(gap)) AS drift
FROM gaps
GROUP BY ALL
