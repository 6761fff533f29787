SELECT data_year, data_month,
       row_number() OVER (
           PARTITION BY data_year, data_month
           ORDER BY tpep_pickup_datetime NULLS LAST, vendorid NULLS LAST, total_amount NULLS LAST
       )::INTEGER AS row_no,
       vendorid, tpep_pickup_datetime, total_amount
FROM conformed_fact
QUALIFY row_no <= 5
