SELECT data_year, data_month, column_name,
       count(*) AS row_count,
       count(*) - count(content) AS missing_count,
       count(DISTINCT CASE content WHEN '-0.0' THEN '0.0' ELSE content END) AS distinct_count,
       min(number) AS min_value,
       max(number) AS max_value,
       avg(number) AS mean_value
FROM (
    SELECT *,
           CASE WHEN column_name <> 'store_and_fwd_flag' THEN try_cast(content AS DOUBLE) END
               AS number
    FROM (
        SELECT data_year, data_month, COLUMNS(* EXCLUDE (data_year, data_month))::VARCHAR
        FROM conformed_fact
    )
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (data_year, data_month))))
)
GROUP BY data_year, data_month, column_name
