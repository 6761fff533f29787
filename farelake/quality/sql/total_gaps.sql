WITH gaps AS (
    SELECT data_year, data_month, vendorid AS vendor_id,
           CASE WHEN isfinite(total_amount) THEN round(total_amount * 100) END - list_sum([
               CASE WHEN isfinite(charge) THEN round(charge * 100) ELSE 0 END
               FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                              improvement_surcharge, congestion_surcharge, airport_fee,
                              cbd_congestion_fee]
           ]) AS gap
    FROM yellow_taxi
)
SELECT data_year, data_month, vendor_id,
       count(*) AS row_count,
       count(*) - count(gap) AS no_total_rows,
       count(*) FILTER (gap > 0) AS over_rows,
       count(*) FILTER (gap < 0) AS under_rows,
       coalesce(sum(gap) FILTER (gap > 0), 0)::BIGINT AS over_cents,
       coalesce(sum(-gap) FILTER (gap < 0), 0)::BIGINT AS under_cents
FROM gaps
GROUP BY data_year, data_month, vendor_id
