SELECT * FROM fact_trip WHERE trip_distance > 0
