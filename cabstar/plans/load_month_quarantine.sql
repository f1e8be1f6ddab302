WITH lookup AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id,
           CASE WHEN Borough IN ('N/A', '') THEN NULL ELSE Borough END AS borough,
           CASE WHEN Zone IN ('N/A', '') THEN NULL ELSE Zone END AS zone,
           CASE WHEN service_zone IN ('N/A', '') THEN NULL ELSE service_zone END AS service_zone
    FROM zone_lookup
),
zone_parent AS (
    SELECT location_id, borough, zone FROM dim_location
    UNION ALL
    SELECT location_id, min(borough), min(zone) FROM lookup
    WHERE location_id NOT IN (SELECT location_id FROM dim_location) GROUP BY location_id
),
quarantine AS (
    SELECT t.*,
           CASE WHEN NOT COALESCE(VendorID IN (0, 1, 2) AND RatecodeID IN (1, 2, 3, 4, 5, 6, 99) AND payment_type IN (0, 1, 2, 3, 4, 5, 6), FALSE) THEN 'unknown_code'
                WHEN (t.PULocationID IS NOT NULL AND t.PULocationID NOT IN (SELECT location_id FROM zone_parent))
                  OR (t.DOLocationID IS NOT NULL AND t.DOLocationID NOT IN (SELECT location_id FROM zone_parent))
                  THEN 'unknown_zone'
                WHEN length(t.store_and_fwd_flag) > 1 THEN 'flag_too_long' END AS reason
    FROM trip_records t WHERE source_file = 'trips_2024-02.parquet'
)
SELECT "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "Airport_fee", "total_amount", "source_file", reason FROM quarantine WHERE reason IS NOT NULL
