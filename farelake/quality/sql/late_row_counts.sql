SELECT data_year, data_month,
       year(tpep_pickup_datetime)::INTEGER AS pickup_year,
       month(tpep_pickup_datetime)::INTEGER AS pickup_month,
       count(*) AS row_count,
       date_diff('month', tpep_pickup_datetime::DATE, make_date(data_year, data_month, 1))::INTEGER
           AS months_late
FROM yellow_taxi
GROUP BY ALL
