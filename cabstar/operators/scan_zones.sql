WITH lookup AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id,
           CASE WHEN Borough IN ('N/A', '') THEN NULL ELSE Borough END AS borough,
           CASE WHEN Zone IN ('N/A', '') THEN NULL ELSE Zone END AS zone,
           CASE WHEN service_zone IN ('N/A', '') THEN NULL ELSE service_zone END AS service_zone
    FROM zone_lookup
)
SELECT * FROM lookup
