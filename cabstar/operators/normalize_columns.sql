SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag, PULocationID AS pu_location_id,
       DOLocationID AS do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, congestion_surcharge, Airport_fee AS airport_fee
FROM trip_records
