WITH held AS (SELECT data_year, data_month, count(*) AS n FROM yellow_taxi GROUP BY ALL),
logged AS (
    SELECT load_year AS data_year, load_month AS data_month,
           count(*) FILTER (lower(status) = 'success') AS successes,
           count(*) FILTER (lower(status) = 'failed') AS failures,
           max(id) FILTER (lower(status) = 'success') AS id
    FROM ingestion_log
    WHERE table_name = 'yellow_taxi' AND load_year IS NOT NULL AND load_month IS NOT NULL
    GROUP BY ALL
)
SELECT data_year, data_month,
       coalesce(n, 0) AS rows_stored,
       coalesce(successes, 0) AS success_entries,
       coalesce(failures, 0) AS failed_entries,
       rows_loaded AS rows_logged,
       CASE WHEN n IS NULL AND id IS NULL THEN 'never_loaded'
            WHEN id IS NULL THEN 'unlogged'
            WHEN n IS NULL THEN 'data_missing'
            WHEN n = rows_loaded THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM held
FULL JOIN logged USING (data_year, data_month)
LEFT JOIN ingestion_log USING (id)
