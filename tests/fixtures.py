"""Small hand-made trip files with edge cases, written as Parquet for the tests.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from cabstar.schemas import RAW_TRIP_SCHEMA

# Zone lookup rows: codes 2 and 3 share borough and name; 4 holds 'N/A' markers.
ZONES = [
    (1, "Manhattan", "Alpha", "Yellow Zone"),
    (2, "Queens", "Beta", "Airports"),
    (3, "Queens", "Beta", "Boro Zone"),
    (4, "Unknown", "N/A", "N/A"),
]

# case_id, VendorID, pickup, dropoff, passengers, distance, RatecodeID, PU, DO,
# payment_type, fare_amount, congestion_surcharge (None is NULL)
TRIPS = [
    (1, 1, "2024-01-07 08:00:00", "2024-01-07 08:10:30", 1, 2.0, 1, 1, 2, 1, 10.0, 2.5),
    (2, 2, "2024-01-08 08:30:00", "2024-01-08 08:50:00", None, 3.0, 2, 2, 1, 2, 20.0, 0.0),
    (3, 2, "2024-01-31 23:50:00", "2024-02-01 00:20:00", 3, 10.0, 99, 3, 1, 0, 40.0, 2.5),
    (4, 0, "2023-12-30 00:00:00", "2023-12-30 00:00:30", 0, 1.005, 1, 4, 4, 5, 3.0, 0.0),
    (5, 1, "2024-01-09 10:00:00", "2024-01-09 10:05:00", 1, 0.0, 1, 1, 1, 1, 5.0, 0.0),
    (6, 1, "2024-01-09 10:00:00", "2024-01-09 10:00:00", 1, 1.0, 1, 1, 1, 2, 5.0, 0.0),
    (7, 1, "2024-01-09 10:00:00", "2024-01-09 09:59:00", 1, 1.0, 1, 1, 1, 1, 5.0, 0.0),
    (8, 1, "2024-01-09 10:00:00", "2024-01-09 10:05:00", 1, 1.0, 1, 1, 1, 4, -1.5, 0.0),
    (9, 1, "2024-01-09 10:00:00", "2024-01-09 10:05:00", 1, 1.0, 1, 1, 1, 1, 5.0, None),
    (10, 1, "2024-01-09 10:00:00", None, 1, 1.0, 1, 1, 1, 1, 5.0, 0.0),
    (11, 6, "2024-01-09 10:00:00", "2024-01-09 10:05:00", 1, 1.0, 1, 1, 1, 1, 5.0, 0.0),
    (12, 1, "2024-01-09 10:00:00", "2024-01-09 10:05:00", 1, 1.0, None, 1, 1, 0, 5.0, 0.0),
    (13, 1, "2024-01-09 10:00:00", "2024-01-09 10:05:00", 1, 1.0, 1, 1, 1, 9, 5.0, 0.0),
]


def _ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


def raw_rows(file_name: str = "trips_2024-01.parquet") -> list[tuple]:
    """The trips as raw rows: fixed extra charges and a decoy total of -1."""
    out = []
    for (_, vendor, pu_t, do_t, pax, dist, rate, pu, do, pay, fare, cong) in TRIPS:
        out.append((vendor, _ts(pu_t), _ts(do_t), pax, dist, rate, "N", pu, do, pay, fare,
                    0.0, 0.5, 0.0, 0.0, 1.0, cong, 0.0, -1.0, file_name))
    return out


def raw_frame(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else raw_rows(), RAW_TRIP_SCHEMA)


def write_landing(spark: SparkSession, folder: str, files: dict[str, list[tuple]]) -> str:
    """Writes each file's raw rows as one Parquet file named after it under ``folder``."""
    for name, rows in files.items():
        tmp = os.path.join(folder, "_staging_" + name)
        raw_frame(spark, rows).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(folder, name))
    return folder


def zone_lookup_frame(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(
        rows if rows is not None else ZONES,
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )


def write_tables(spark: SparkSession, folder: str, raw: list[tuple] | None = None,
                 zones: list[tuple] | None = None, fact: DataFrame | None = None,
                 dim_location: DataFrame | None = None) -> str:
    """Writes trip_records, zone_lookup, dim_location and fact_trip under ``folder``."""
    from cabstar.operators.normalize import loadable_trips, with_surrogate_key
    from cabstar.sources.files import scan_zones

    raw_frame(spark, raw).write.parquet(os.path.join(folder, "trip_records.parquet"))
    zone_lookup_frame(spark, zones).write.parquet(os.path.join(folder, "zone_lookup.parquet"))
    if dim_location is None:
        dim_location = scan_zones(spark, os.path.join(folder, "zone_lookup.parquet"))
    dim_location.write.parquet(os.path.join(folder, "dim_location.parquet"))
    if fact is None:
        from cabstar.sources.files import scan_trips, tag_source_month

        landed = tag_source_month(
            scan_trips(spark, os.path.join(folder, "trip_records.parquet"), provenance=True))
        fact = with_surrogate_key(loadable_trips(landed, keep=["source_month", "_file_path",
                                                               "_row_index"]))
        fact = fact.select("trip_id", *[c for c in fact.columns if c != "trip_id"])
    fact.write.parquet(os.path.join(folder, "fact_trip.parquet"))
    return folder
