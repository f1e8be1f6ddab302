WITH lookup AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id,
           CASE WHEN Borough IN ('N/A', '') THEN NULL ELSE Borough END AS borough,
           CASE WHEN Zone IN ('N/A', '') THEN NULL ELSE Zone END AS zone,
           CASE WHEN service_zone IN ('N/A', '') THEN NULL ELSE service_zone END AS service_zone
    FROM zone_lookup
)
SELECT 'dim_vendor' AS dimension, 0 AS rows_before, 3 AS rows_inserted, 3 AS rows_after
UNION ALL SELECT 'dim_ratecode', 0, 7, 7
UNION ALL SELECT 'dim_payment_type', 0, 7, 7
UNION ALL
SELECT 'dim_location', (SELECT COUNT(*) FROM dim_location),
       (SELECT COUNT(DISTINCT location_id) FROM lookup
        WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location)),
       (SELECT COUNT(*) FROM dim_location) + (SELECT COUNT(DISTINCT location_id) FROM lookup
        WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location))
