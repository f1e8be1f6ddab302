SELECT source_file, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE NOT COALESCE(VendorID IN (0, 1, 2) AND RatecodeID IN (1, 2, 3, 4, 5, 6, 99) AND payment_type IN (0, 1, 2, 3, 4, 5, 6), FALSE)) AS unknown_code_rows,
       COUNT(*) FILTER (WHERE COALESCE(VendorID IN (0, 1, 2) AND RatecodeID IN (1, 2, 3, 4, 5, 6, 99) AND payment_type IN (0, 1, 2, 3, 4, 5, 6), FALSE) AND CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END <= 0) AS distance_le0,
       COUNT(*) FILTER (WHERE COALESCE(VendorID IN (0, 1, 2) AND RatecodeID IN (1, 2, 3, 4, 5, 6, 99) AND payment_type IN (0, 1, 2, 3, 4, 5, 6), FALSE) AND tpep_dropoff_datetime <= tpep_pickup_datetime) AS duration_le0,
       COUNT(*) FILTER (WHERE COALESCE(VendorID IN (0, 1, 2) AND RatecodeID IN (1, 2, 3, 4, 5, 6, 99) AND payment_type IN (0, 1, 2, 3, 4, 5, 6), FALSE) AND (CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END + CASE WHEN isnan(extra) THEN NULL ELSE extra END + CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END + CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END + CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END + CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END + CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END + CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END) <= 0) AS total_le0
FROM trip_records GROUP BY 1 ORDER BY 1
