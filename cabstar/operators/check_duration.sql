SELECT COUNT(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS failures,
       CASE WHEN COUNT(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) > 0 THEN 'warn' ELSE 'pass' END AS status
FROM fact_trip f
