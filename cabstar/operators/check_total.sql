SELECT COUNT(*) FILTER (WHERE (f.fare_amount + f.extra + f.mta_tax + f.tip_amount + f.tolls_amount + f.improvement_surcharge + f.congestion_surcharge + f.airport_fee) <= 0) AS failures,
       CASE WHEN COUNT(*) FILTER (WHERE (f.fare_amount + f.extra + f.mta_tax + f.tip_amount + f.tolls_amount + f.improvement_surcharge + f.congestion_surcharge + f.airport_fee) <= 0) > 0 THEN 'warn' ELSE 'pass' END AS status
FROM fact_trip f
