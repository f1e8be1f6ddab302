"""Warehouses that start from an archive of trips, and the keys their loads take."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cabstar.plans import loads
from cabstar.plans.warehouse import Warehouse
from cabstar.sources import files
from tests.fixtures import raw_rows, write_landing, zone_lookup_frame


@pytest.fixture()
def place(spark, scratch_dir):
    """An archive of two months with ten trips each, and landed rows of one month."""
    land = os.path.join(scratch_dir, "landing")
    os.makedirs(land)
    write_landing(spark, land, {"trips_2024-01.parquet": raw_rows()})
    raw = files.scan_trips(spark, land, provenance=True)
    months = [loads.keyed_facts(raw, month, base) for month, base in (("2023-12", 1), ("2024-01", 101))]
    archive = os.path.join(scratch_dir, "archive.parquet")
    months[0].unionByName(months[1]).write.parquet(archive)
    return archive, os.path.join(scratch_dir, "wh"), raw, files.zone_lookup_frame(zone_lookup_frame(spark))


def _open(spark, archive, root):
    """The warehouse as a new session finds it, with an empty catalog."""
    wh = Warehouse(spark, root, f"r_{uuid.uuid4().hex[:8]}", archive)
    wh.ensure_tables()
    return wh


def _per_month(wh):
    return {r.source_month: r["count"] for r in wh.table("fact_trip").groupBy("source_month").count().collect()}


def _held(root):
    return sorted(d for d in os.listdir(os.path.join(root, "fact_trip_loads")) if d.startswith("source_month"))


def test_a_load_writes_only_its_own_month(spark, place):
    archive, root, raw, zones = place
    wh = _open(spark, archive, root)
    assert loads.load_month(wh, raw, "2024-02", zones).count() == 10
    assert _per_month(wh) == {"2023-12": 10, "2024-01": 10, "2024-02": 10}
    assert _held(root) == ["source_month=2024-02"]
    assert wh.table("fact_trip").select("trip_id").distinct().count() == 30


def test_archived_months_can_be_replaced_emptied_and_extended(spark, place):
    archive, root, raw, zones = place
    wh = _open(spark, archive, root)
    loads.load_with_quarantine(wh, raw, "2024-01", zones, replace=True)
    assert _per_month(wh) == {"2023-12": 10, "2024-01": 10}
    assert wh.table("fact_trip").where("source_month = '2024-01'").agg(F.min("trip_id")).first()[0] > 110
    wh.replace_month("fact_trip", "2024-01", loads.keyed_facts(raw, "2024-01", 1).limit(0))
    assert _per_month(wh) == _per_month(_open(spark, archive, root)) == {"2023-12": 10}
    loads.append_facts(wh, raw.withColumn("source_month", F.lit("2023-12")))
    assert _per_month(wh) == _per_month(_open(spark, archive, root)) == {"2023-12": 20}


def test_many_loads_use_few_keys(spark, place):
    archive, root, raw, zones = place
    wh = _open(spark, archive, root)
    for _ in range(3):
        loads.load_with_quarantine(wh, raw, "2024-01", zones, replace=True)
    top = wh.table("fact_trip").agg(F.max("trip_id")).first()[0]
    assert top <= 110 + 3 * len(raw_rows())
    assert _open(spark, archive, root).reserve_trip_ids(5) > top


def test_zones_from_csv_equal_zones_from_parquet(spark, scratch_dir):
    lookup = zone_lookup_frame(spark)
    path = os.path.join(scratch_dir, "zones.csv")
    lookup.toPandas().to_csv(path, index=False)
    read = sorted(map(str, files.scan_zones(spark, path).collect()))
    assert read == sorted(map(str, files.zone_lookup_frame(lookup).collect()))
