SELECT trip_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) AS INTEGER) AS pickup_day_number,
       rpad(dayname(tpep_pickup_datetime), 9, ' ') AS pickup_day_name,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM fact_trip
