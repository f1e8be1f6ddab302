WITH flagged AS (
    SELECT 'negative_distance' AS rule, payment_type FROM fact_trip WHERE trip_distance <= 0
    UNION ALL
    SELECT 'negative_duration', payment_type FROM fact_trip WHERE tpep_dropoff_datetime <= tpep_pickup_datetime
    UNION ALL
    SELECT 'total_sum', payment_type FROM fact_trip f WHERE (f.fare_amount + f.extra + f.mta_tax + f.tip_amount + f.tolls_amount + f.improvement_surcharge + f.congestion_surcharge + f.airport_fee) <= 0
)
SELECT rule, CAST(payment_type AS INTEGER) AS payment_type, COUNT(*) AS failures,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY rule) AS share
FROM flagged GROUP BY 1, 2 ORDER BY 1, 2
