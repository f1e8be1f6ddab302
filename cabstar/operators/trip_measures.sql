SELECT trip_id,
       CAST(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS DOUBLE)
           / CAST(60000000 AS DOUBLE) AS trip_duration,
       (f.fare_amount + f.extra + f.mta_tax + f.tip_amount + f.tolls_amount + f.improvement_surcharge + f.congestion_surcharge + f.airport_fee) AS total_amount
FROM fact_trip f
