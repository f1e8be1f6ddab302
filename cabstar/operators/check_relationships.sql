SELECT trip_id, 'pu_location_id' AS column_name, pu_location_id AS value
FROM fact_trip WHERE pu_location_id IS NOT NULL
  AND pu_location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL)
UNION ALL
SELECT trip_id, 'do_location_id', do_location_id
FROM fact_trip WHERE do_location_id IS NOT NULL
  AND do_location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL)
