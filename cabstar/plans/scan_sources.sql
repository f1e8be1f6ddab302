SELECT 'dim_vendor' AS table_name, 3 AS row_count
UNION ALL SELECT 'dim_ratecode', 7
UNION ALL SELECT 'dim_payment_type', 7
UNION ALL SELECT 'dim_location', COUNT(*) FROM dim_location
UNION ALL SELECT 'fact_trip', COUNT(*) FROM fact_trip
