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
FROM trip_records
