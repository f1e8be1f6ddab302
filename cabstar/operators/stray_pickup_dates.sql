SELECT source_file, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS rows
FROM trip_records
WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '(\d{4}-\d{2})', 1)
GROUP BY 1, 2 ORDER BY 1, 2
