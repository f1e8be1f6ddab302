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
lookup AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id,
           CASE WHEN Borough IN ('N/A', '') THEN NULL ELSE Borough END AS borough,
           CASE WHEN Zone IN ('N/A', '') THEN NULL ELSE Zone END AS zone,
           CASE WHEN service_zone IN ('N/A', '') THEN NULL ELSE service_zone END AS service_zone
    FROM zone_lookup
),
zone_parent AS (
    SELECT location_id, borough, zone FROM dim_location
    UNION ALL
    SELECT location_id, min(borough), min(zone) FROM lookup
    WHERE location_id NOT IN (SELECT location_id FROM dim_location) GROUP BY location_id
),
loadable AS (
    SELECT source_file, CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS INTEGER) AS passenger_count,
           CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
           CAST(RatecodeID AS INTEGER) AS ratecode_id, store_and_fwd_flag,
           CAST(PULocationID AS INTEGER) AS pu_location_id, CAST(DOLocationID AS INTEGER) AS do_location_id,
           CAST(payment_type AS INTEGER) AS payment_type,
           CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
           CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
           CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
           CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
           CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
           CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
           CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
           CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS airport_fee
    FROM trip_records WHERE VendorID IN (0, 1, 2) AND RatecodeID IN (1, 2, 3, 4, 5, 6, 99) AND payment_type IN (0, 1, 2, 3, 4, 5, 6)
),
valid AS (
    SELECT f.source_file, COUNT(*) AS valid_rows
    FROM loadable f
    JOIN vendor v ON f.vendor_id = v.vendor_id
    JOIN ratecode r ON f.ratecode_id = r.ratecode_id
    JOIN zone_parent pu ON f.pu_location_id = pu.location_id
    JOIN zone_parent dz ON f.do_location_id = dz.location_id
    JOIN payment p ON f.payment_type = p.payment_type_id
    WHERE f.trip_distance > 0 AND f.tpep_dropoff_datetime > f.tpep_pickup_datetime AND (f.fare_amount + f.extra + f.mta_tax + f.tip_amount + f.tolls_amount + f.improvement_surcharge + f.congestion_surcharge + f.airport_fee) > 0
    GROUP BY 1
),
counts AS (
    SELECT source_file, COUNT(*) AS raw_rows,
           COUNT(*) FILTER (WHERE NOT COALESCE(VendorID IN (0, 1, 2) AND RatecodeID IN (1, 2, 3, 4, 5, 6, 99) AND payment_type IN (0, 1, 2, 3, 4, 5, 6), FALSE)) AS unknown_code_rows
    FROM trip_records GROUP BY 1
)
SELECT c.source_file, c.raw_rows, c.unknown_code_rows, c.raw_rows - c.unknown_code_rows AS loadable_rows,
       COALESCE(v.valid_rows, 0) AS valid_rows,
       c.raw_rows - c.unknown_code_rows - COALESCE(v.valid_rows, 0) AS dropped_rows
FROM counts c LEFT JOIN valid v USING (source_file) ORDER BY 1
