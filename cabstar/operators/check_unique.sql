SELECT LocationID AS column_value, COUNT(*) AS occurrences
FROM zone_lookup WHERE LocationID IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
