SELECT model, "materialized", row_count,
       (SELECT count(*) FROM valid_trips) AS total_trips,
       (SELECT sum(total_amount) FROM valid_trips) AS total_revenue
FROM (
    SELECT 'staged', 'view', count(*) FROM valid_trips
    UNION ALL
    SELECT 'enriched', 'view', count(*) FROM valid_trips
    UNION ALL
    SELECT 'daily_revenue', 'table', count(*) FROM (SELECT DISTINCT pickup_date FROM valid_trips)
    UNION ALL
    SELECT 'location_summary', 'table', count(*)
    FROM (SELECT DISTINCT pickup_location_id FROM valid_trips)
) AS models(model, "materialized", row_count)
