SELECT * FROM fact_trip f WHERE (f.fare_amount + f.extra + f.mta_tax + f.tip_amount + f.tolls_amount + f.improvement_surcharge + f.congestion_surcharge + f.airport_fee) > 0
