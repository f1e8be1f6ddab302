WITH loadable AS (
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
    FROM trip_records WHERE source_file = 'trips_2024-01.parquet' AND VendorID IN (0, 1, 2) AND RatecodeID IN (1, 2, 3, 4, 5, 6, 99) AND payment_type IN (0, 1, 2, 3, 4, 5, 6)
),
ranked AS (
    SELECT row_number() OVER (ORDER BY vendor_id ASC NULLS FIRST, tpep_pickup_datetime ASC NULLS FIRST, tpep_dropoff_datetime ASC NULLS FIRST, passenger_count ASC NULLS FIRST, trip_distance ASC NULLS FIRST, ratecode_id ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST, pu_location_id ASC NULLS FIRST, do_location_id ASC NULLS FIRST, payment_type ASC NULLS FIRST, fare_amount ASC NULLS FIRST, extra ASC NULLS FIRST, mta_tax ASC NULLS FIRST, tip_amount ASC NULLS FIRST, tolls_amount ASC NULLS FIRST, improvement_surcharge ASC NULLS FIRST, congestion_surcharge ASC NULLS FIRST, airport_fee ASC NULLS FIRST) AS position, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
    FROM loadable
)
SELECT * FROM ranked WHERE position BETWEEN 101 AND 150 ORDER BY position
