SELECT COUNT(*) FILTER (WHERE trip_distance <= 0) AS failures,
       CASE WHEN COUNT(*) FILTER (WHERE trip_distance <= 0) > 0 THEN 'warn' ELSE 'pass' END AS status
FROM fact_trip f
