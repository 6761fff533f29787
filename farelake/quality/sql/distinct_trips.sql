SELECT * EXCLUDE (stored_month),
       year(min(stored_month))::INTEGER AS data_year,
       month(min(stored_month))::INTEGER AS data_month,
       count(*) AS copies
FROM (
    SELECT * EXCLUDE (data_year, data_month), make_date(data_year, data_month, 1) AS stored_month
    FROM conformed_fact
)
GROUP BY ALL
