WITH vendor(vendor_id, vendor_name) AS (
    VALUES (0, 'Unknown'), (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc.')
),
ratecode(ratecode_id, ratecode_desc) AS (
    VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
           (5, 'Negotiated fare'), (6, 'Group ride'), (99, 'Unknown')
),
payment(payment_type_id, payment_desc) AS (
    VALUES (0, 'Unknown'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
           (5, 'Unknown'), (6, 'Voided trip')
),
enriched AS (
    SELECT f.trip_id, f.vendor_id, v.vendor_name, f.tpep_pickup_datetime, f.tpep_dropoff_datetime,
           CAST(epoch_us(f.tpep_dropoff_datetime) - epoch_us(f.tpep_pickup_datetime) AS DOUBLE)
               / CAST(60000000 AS DOUBLE) AS trip_duration,
           f.passenger_count, f.trip_distance, f.ratecode_id, r.ratecode_desc, f.store_and_fwd_flag,
           f.pu_location_id, pu.zone AS partida, pu.borough AS pu_borough,
           f.do_location_id, dz.zone AS llegada, dz.borough AS do_borough,
           f.payment_type, p.payment_desc,
           f.fare_amount, f.extra, f.mta_tax, f.tip_amount, f.tolls_amount, f.improvement_surcharge,
           f.congestion_surcharge, f.airport_fee,
           (f.fare_amount + f.extra + f.mta_tax + f.tip_amount + f.tolls_amount + f.improvement_surcharge + f.congestion_surcharge + f.airport_fee) AS total_amount, f.source_month
    FROM fact_trip f
    JOIN vendor v ON f.vendor_id = v.vendor_id
    JOIN ratecode r ON f.ratecode_id = r.ratecode_id
    JOIN dim_location pu ON f.pu_location_id = pu.location_id
    JOIN dim_location dz ON f.do_location_id = dz.location_id
    JOIN payment p ON f.payment_type = p.payment_type_id
    WHERE f.trip_distance > 0
      AND f.tpep_dropoff_datetime > f.tpep_pickup_datetime
      AND (f.fare_amount + f.extra + f.mta_tax + f.tip_amount + f.tolls_amount + f.improvement_surcharge + f.congestion_surcharge + f.airport_fee) > 0
),
fct AS (
    SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           CAST(dayofweek(tpep_pickup_datetime) AS INTEGER) AS pickup_day_number,
           rpad(dayname(tpep_pickup_datetime), 9, ' ') AS pickup_day_name,
           CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
    FROM enriched
)
SELECT pickup_hour, COUNT(*) AS total_viajes, CASE WHEN COUNT(total_amount) = 0 THEN NULL ELSE CAST(sign(SUM(CAST(CAST(total_amount AS DECIMAL(20,6)) * 1000000 AS HUGEINT))) * ((abs(SUM(CAST(CAST(total_amount AS DECIMAL(20,6)) * 1000000 AS HUGEINT))) * 2 + COUNT(total_amount) * 10000) // (COUNT(total_amount) * 20000)) AS DOUBLE) / 100.0 END AS ingreso_promedio
FROM fct WHERE airport_fee > 0 GROUP BY 1 ORDER BY 1
