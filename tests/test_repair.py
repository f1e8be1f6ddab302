"""Removing doubly loaded trips, applying corrections, and single-month runs. All rows are made up."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from cabstar.plans.published import load_published_month
from cabstar.plans.warehouse import Warehouse
from cabstar.schemas import FACT_TRIP_SCHEMA
from cabstar.sources import files
from tests.fixtures import raw_frame, zone_lookup_frame


def trips(spark, *rows):
    """Trips of (trip_id, source_month, distance, payment_type), with NULL in all other columns."""
    given = {"trip_id": 0, "source_month": 1, "trip_distance": 2, "payment_type": 3}
    full = [tuple(row[given[f.name]] if f.name in given else None for f in FACT_TRIP_SCHEMA) for row in rows]
    return spark.createDataFrame(full, FACT_TRIP_SCHEMA)


def short(df):
    return sorted(tuple(r) for r in df.select("trip_id", "source_month", F.col("trip_distance").cast("string"), "payment_type").collect())


def warehouse(spark, folder, fact):
    """A warehouse that starts from these trips, and a function to open it anew."""
    archive = os.path.join(folder, "archive.parquet")
    fact.write.parquet(archive)

    def opened():
        wh = Warehouse(spark, os.path.join(folder, "wh"), f"r_{uuid.uuid4().hex[:8]}", archive)
        wh.ensure_tables()
        return wh

    return opened


def test_single_months_load_into_a_lasting_warehouse(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "wh")
    zones = files.zone_lookup_frame(zone_lookup_frame(spark))
    rows = raw_frame(spark).drop("source_file")
    rows.unionByName(rows).write.parquet(f"{landing}/trips_2024-01.parquet")
    rows.toDF(*[c.lower() for c in rows.columns]).write.parquet(f"{landing}/trips_2024-03.parquet")
    rows.drop("extra").write.parquet(f"{landing}/trips_2024-04.parquet")

    def run(month):
        return load_published_month(spark, root, f"r_{uuid.uuid4().hex[:8]}", landing, zones, 2024, month, chunksize=4)

    for month in (1, 3, 1):
        wh = run(month)
    fact = wh.table("fact_trip")
    assert {r[0]: r[1] for r in fact.groupBy("source_month").count().collect()} == {"2024-01": 20, "2024-03": 10}
    assert fact.select("trip_id").distinct().count() == 30
    assert fact.groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0] <= 4
    refused = wh.table("quarantine").groupBy("source_file", "reason").count().collect()
    assert {tuple(r) for r in refused} == {("trips_2024-01.parquet", "unknown_code", 6), ("trips_2024-03.parquet", "unknown_code", 3)}
    with pytest.raises(ValueError, match="extra"):
        run(4)
