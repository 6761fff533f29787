SELECT data_year, data_month,
       printf('yellow_taxi_y%dm%02d', data_year, data_month) AS partition_name,
       data_year + data_month // 12 AS next_year,
       data_month % 12 + 1 AS next_month,
       sum(is_row)::BIGINT AS row_count,
       sum(is_row) > 0 AS is_loaded
FROM (
    SELECT data_year, data_month, 1 AS is_row FROM yellow_taxi
    UNION ALL
    SELECT load_year, load_month, 0 FROM load_requests WHERE load_month BETWEEN 1 AND 12
)
GROUP BY data_year, data_month
