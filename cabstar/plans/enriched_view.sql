-- Enriched trips: the five inner label joins, trip duration in minutes,
-- the total recomputed from the eight charges, and the three validity
-- rules. {staging} is the namespace of the staging views; {zone_hint}
-- is a broadcast hint for the zone roles when their size was checked.
SELECT {zone_hint}
    ft.trip_id,
    ft.vendor_id,
    dv.vendor_name,
    ft.tpep_pickup_datetime,
    ft.tpep_dropoff_datetime,
    CAST(timestampdiff(MICROSECOND, ft.tpep_pickup_datetime, ft.tpep_dropoff_datetime) AS DOUBLE)
        / 60000000.0D AS trip_duration,
    ft.passenger_count,
    ft.trip_distance,
    ft.ratecode_id,
    dr.ratecode_desc,
    ft.store_and_fwd_flag,
    ft.pu_location_id,
    pu.zone AS partida,
    pu.borough AS pu_borough,
    ft.do_location_id,
    dz.zone AS llegada,
    dz.borough AS do_borough,
    ft.payment_type,
    dp.payment_desc,
    ft.fare_amount,
    ft.extra,
    ft.mta_tax,
    ft.tip_amount,
    ft.tolls_amount,
    ft.improvement_surcharge,
    ft.congestion_surcharge,
    ft.airport_fee,
    ft.fare_amount + ft.extra + ft.mta_tax + ft.tip_amount + ft.tolls_amount
        + ft.improvement_surcharge + ft.congestion_surcharge + ft.airport_fee AS total_amount
FROM {staging}.stg_fact_trip ft
JOIN {staging}.stg_dim_vendor dv ON ft.vendor_id = dv.vendor_id
JOIN {staging}.stg_dim_ratecode dr ON ft.ratecode_id = dr.ratecode_id
JOIN {staging}.stg_dim_location pu ON ft.pu_location_id = pu.location_id
JOIN {staging}.stg_dim_location dz ON ft.do_location_id = dz.location_id
JOIN {staging}.stg_dim_payment_type dp ON ft.payment_type = dp.payment_type_id
WHERE ft.trip_distance > 0
  AND ft.tpep_dropoff_datetime > ft.tpep_pickup_datetime
  AND ft.fare_amount + ft.extra + ft.mta_tax + ft.tip_amount + ft.tolls_amount
      + ft.improvement_surcharge + ft.congestion_surcharge + ft.airport_fee > 0
