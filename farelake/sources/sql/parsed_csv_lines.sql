-- Every non-empty line after a header, with its typed values and the reason if it is malformed.
WITH cut AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS pieces
    FROM trip_csv_lines
    WHERE line_no = 1 OR line_text <> ''
),
fields AS (
    SELECT file_name, line_no, line_text, len(pieces) AS width, place,
           regexp_full_match(piece, '"(?:[^"]|"")*') AS is_open,
           CASE WHEN piece LIKE '"%'
                THEN replace(regexp_extract(piece, '^"((?:[^"]|"")*)', 1), '""', '"')
                     || regexp_extract(piece, '^"(?:[^"]|"")*"?(.*)', 1)
                ELSE piece END AS field
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM cut)
),
named AS (
    SELECT body.*, header.field AS spelling, lower(header.field) AS name, header.width AS expected,
           CASE WHEN body.field NOT IN ('', 'NA', 'NaN') THEN body.field END AS content
    FROM fields AS body
    LEFT JOIN fields AS header
        ON header.file_name = body.file_name AND header.place = body.place AND header.line_no = 1
    WHERE body.line_no > 1
),
typed AS (
    SELECT *,
           try_cast(regexp_extract(content, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS whole,
           try_cast(regexp_extract(content, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
               AS DOUBLE) AS number,
           CASE WHEN strftime(try_cast(content AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = content
                THEN try_cast(content AS TIMESTAMP) END AS moment,
           content IS NOT NULL AND CASE
               WHEN name IN ('vendorid', 'passenger_count', 'ratecodeid', 'pulocationid',
                             'dolocationid', 'payment_type') THEN whole IS NULL
               WHEN name IN ('trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
                             'tolls_amount', 'improvement_surcharge', 'total_amount',
                             'congestion_surcharge') THEN number IS NULL
               WHEN name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime') THEN moment IS NULL
               ELSE false END AS is_unfit
    FROM named
)
SELECT file_name, line_no,
       CASE WHEN bool_or(is_open) OR max(width) IS DISTINCT FROM max(expected) THEN 'field_count'
            WHEN bool_or(is_unfit) THEN 'bad_value' END AS reason,
       CASE WHEN reason = 'bad_value' THEN min_by(spelling, place) FILTER (is_unfit) END
           AS bad_column,
       line_text,
       first(whole ORDER BY place) FILTER (name = 'vendorid') AS vendorid,
       first(moment ORDER BY place) FILTER (name = 'tpep_pickup_datetime') AS tpep_pickup_datetime,
       first(moment ORDER BY place) FILTER (name = 'tpep_dropoff_datetime')
           AS tpep_dropoff_datetime,
       first(whole ORDER BY place) FILTER (name = 'passenger_count') AS passenger_count,
       first(number ORDER BY place) FILTER (name = 'trip_distance') AS trip_distance,
       first(whole ORDER BY place) FILTER (name = 'ratecodeid') AS ratecodeid,
       first(content ORDER BY place) FILTER (name = 'store_and_fwd_flag') AS store_and_fwd_flag,
       first(whole ORDER BY place) FILTER (name = 'pulocationid') AS pulocationid,
       first(whole ORDER BY place) FILTER (name = 'dolocationid') AS dolocationid,
       first(whole ORDER BY place) FILTER (name = 'payment_type') AS payment_type,
       first(number ORDER BY place) FILTER (name = 'fare_amount') AS fare_amount,
       first(number ORDER BY place) FILTER (name = 'extra') AS extra,
       first(number ORDER BY place) FILTER (name = 'mta_tax') AS mta_tax,
       first(number ORDER BY place) FILTER (name = 'tip_amount') AS tip_amount,
       first(number ORDER BY place) FILTER (name = 'tolls_amount') AS tolls_amount,
       first(number ORDER BY place) FILTER (name = 'improvement_surcharge')
           AS improvement_surcharge,
       first(number ORDER BY place) FILTER (name = 'total_amount') AS total_amount,
       first(number ORDER BY place) FILTER (name = 'congestion_surcharge') AS congestion_surcharge
FROM typed
GROUP BY file_name, line_no, line_text
