SELECT 'VendorID' AS column_name, CAST(VendorID AS BIGINT) AS value, COUNT(*) AS rows
FROM trip_records WHERE VendorID IS NOT NULL AND VendorID NOT IN (0, 1, 2) GROUP BY 1, 2
UNION ALL
SELECT 'RatecodeID', CAST(RatecodeID AS BIGINT), COUNT(*)
FROM trip_records WHERE RatecodeID IS NOT NULL AND RatecodeID NOT IN (1, 2, 3, 4, 5, 6, 99) GROUP BY 1, 2
UNION ALL
SELECT 'payment_type', CAST(payment_type AS BIGINT), COUNT(*)
FROM trip_records WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5, 6) GROUP BY 1, 2
