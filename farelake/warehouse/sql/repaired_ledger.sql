SELECT id, table_name, load_year, load_month, rows_loaded, status FROM ingestion_log
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM ingestion_log)
           + row_number() OVER (ORDER BY data_year, data_month),
       'yellow_taxi', data_year, data_month, count(*), 'success'
FROM yellow_taxi
WHERE NOT EXISTS (
    FROM ingestion_log
    WHERE load_year = data_year AND load_month = data_month
      AND table_name = 'yellow_taxi' AND lower(status) = 'success'
)
GROUP BY data_year, data_month
