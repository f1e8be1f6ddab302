SELECT * FROM fact_trip WHERE tpep_dropoff_datetime > tpep_pickup_datetime
