SELECT table_name, CAST(ordinal AS INTEGER) AS ordinal, column_name, data_type
FROM (VALUES
    ('dim_vendor', 1, 'vendor_id', 'int'),
    ('dim_vendor', 2, 'vendor_name', 'string'),
    ('dim_ratecode', 1, 'ratecode_id', 'int'),
    ('dim_ratecode', 2, 'ratecode_desc', 'string'),
    ('dim_payment_type', 1, 'payment_type_id', 'int'),
    ('dim_payment_type', 2, 'payment_desc', 'string'),
    ('dim_location', 1, 'location_id', 'int'),
    ('dim_location', 2, 'borough', 'string'),
    ('dim_location', 3, 'zone', 'string'),
    ('dim_location', 4, 'service_zone', 'string'),
    ('fact_trip', 1, 'trip_id', 'bigint'),
    ('fact_trip', 2, 'vendor_id', 'int'),
    ('fact_trip', 3, 'tpep_pickup_datetime', 'timestamp_ntz'),
    ('fact_trip', 4, 'tpep_dropoff_datetime', 'timestamp_ntz'),
    ('fact_trip', 5, 'passenger_count', 'int'),
    ('fact_trip', 6, 'trip_distance', 'double'),
    ('fact_trip', 7, 'ratecode_id', 'int'),
    ('fact_trip', 8, 'store_and_fwd_flag', 'string'),
    ('fact_trip', 9, 'pu_location_id', 'int'),
    ('fact_trip', 10, 'do_location_id', 'int'),
    ('fact_trip', 11, 'payment_type', 'int'),
    ('fact_trip', 12, 'fare_amount', 'double'),
    ('fact_trip', 13, 'extra', 'double'),
    ('fact_trip', 14, 'mta_tax', 'double'),
    ('fact_trip', 15, 'tip_amount', 'double'),
    ('fact_trip', 16, 'tolls_amount', 'double'),
    ('fact_trip', 17, 'improvement_surcharge', 'double'),
    ('fact_trip', 18, 'congestion_surcharge', 'double'),
    ('fact_trip', 19, 'airport_fee', 'double'),
    ('fact_trip', 20, 'source_month', 'string')
) AS t(table_name, ordinal, column_name, data_type)
