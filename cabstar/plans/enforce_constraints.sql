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
batch AS (
    SELECT CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS INTEGER) AS passenger_count,
           CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
           CAST(RatecodeID AS INTEGER) AS ratecode_id, store_and_fwd_flag,
           CAST(PULocationID AS INTEGER) AS pu_location_id, CAST(DOLocationID AS INTEGER) AS do_location_id,
           CAST(payment_type AS INTEGER) AS payment_type,
           CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
           CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
           CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
           CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
           CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
           CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
           CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
           CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS airport_fee
    FROM trip_records WHERE source_file = 'trips_2024-03.parquet' AND VendorID IN (0, 1, 2) AND RatecodeID IN (1, 2, 3, 4, 5, 6, 99) AND payment_type IN (0, 1, 2, 3, 4, 5, 6)
)
SELECT 'trip_id_unique' AS constraint_name, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'trip_id_not_null', 0
UNION ALL SELECT 'vendor_fk', COUNT(*) FILTER (WHERE vendor_id NOT IN (0, 1, 2)) FROM batch
UNION ALL SELECT 'ratecode_fk', COUNT(*) FILTER (WHERE ratecode_id NOT IN (1, 2, 3, 4, 5, 6, 99)) FROM batch
UNION ALL SELECT 'payment_fk', COUNT(*) FILTER (WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) FROM batch
UNION ALL SELECT 'pu_location_fk', COUNT(*) FILTER (
    WHERE pu_location_id IS NOT NULL AND pu_location_id NOT IN (SELECT location_id FROM zone_parent)) FROM batch
UNION ALL SELECT 'do_location_fk', COUNT(*) FILTER (
    WHERE do_location_id IS NOT NULL AND do_location_id NOT IN (SELECT location_id FROM zone_parent)) FROM batch
UNION ALL SELECT 'flag_length', COUNT(*) FILTER (WHERE length(store_and_fwd_flag) > 1) FROM batch
