"""Months that arrive in pieces, failed replacements and files that do not fit."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cabstar.operators import enrich, marts
from cabstar.operators.joins import StarDimensions
from cabstar.plans import loads, monthly, publish
from cabstar.plans.warehouse import Warehouse
from cabstar.sources import files
from cabstar.streaming.incremental import incremental_hourly_mart
from cabstar.streaming.ingest import ingest_new_files
from tests.fixtures import ZONES, raw_frame, raw_rows, write_landing, zone_lookup_frame


@pytest.fixture()
def place(spark, scratch_dir):
    land = os.path.join(scratch_dir, "landing")
    os.makedirs(land)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), f"a_{uuid.uuid4().hex[:8]}")
    return wh, land, files.zone_lookup_frame(zone_lookup_frame(spark)), os.path.join(scratch_dir, "ck")


def _trips(df):
    return sorted(map(str, df.drop("trip_id").collect()))


def test_a_month_in_several_files_and_deliveries_keeps_every_row(spark, place, scratch_dir):
    wh, land, zones, ck = place
    rows = raw_rows()
    whole = os.path.join(scratch_dir, "whole")
    os.makedirs(whole)
    write_landing(spark, whole, {"trips_2024-01.parquet": rows})
    one = Warehouse(spark, os.path.join(scratch_dir, "one"), f"a_{uuid.uuid4().hex[:8]}")
    want = _trips(ingest_new_files(one, whole, zones, ck + "1"))

    write_landing(spark, land, {"a.parquet": rows[:4], "b.parquet": rows[4:9]})
    assert ingest_new_files(wh, land, zones, ck).count() == 9
    write_landing(spark, land, {"c.parquet": rows[9:]})
    fact = ingest_new_files(wh, land, zones, ck)
    assert _trips(fact) == want
    assert fact.select("trip_id").distinct().count() == fact.count()
    assert wh.table("quarantine").count() == one.table("quarantine").count() == 3


def test_a_file_without_a_month_stops_the_ingestion(spark, place):
    wh, land, zones, ck = place
    write_landing(spark, land, {"trips.parquet": raw_rows("trips.parquet")})
    with pytest.raises(Exception, match="no month in the name"):
        ingest_new_files(wh, land, zones, ck)


def test_a_failed_replacement_leaves_the_stored_month(spark, place):
    wh, land, zones, ck = place
    write_landing(spark, land, {"trips_2024-01.parquet": raw_rows()})
    fact = ingest_new_files(wh, land, zones, ck)
    rows = spark.createDataFrame(fact.collect(), fact.schema)
    broken = rows.withColumn("vendor_id", F.when(F.rand() < 2, F.raise_error(F.lit("stop")).cast("int")))
    with pytest.raises(Exception, match="stop"):
        wh.replace_month("fact_trip", "2024-01", broken)
    spark.catalog.refreshTable(wh.name("fact_trip"))
    assert wh.table("fact_trip").count() == 10
    wh.replace_month("fact_trip", "2024-01", rows.limit(0))
    spark.catalog.refreshTable(wh.name("fact_trip"))
    assert wh.table("fact_trip").count() == 0


def test_monthly_files_as_published_and_files_that_do_not_fit(spark, scratch_dir):
    published = os.path.join(scratch_dir, "published")
    write_landing(spark, os.makedirs(published) or published, {"x.parquet": raw_rows()})
    plain = spark.read.parquet(os.path.join(published, "x.parquet"))
    plain.drop("source_file").coalesce(1).write.parquet(os.path.join(published, "_tmp"))
    part = next(f for f in os.listdir(os.path.join(published, "_tmp")) if f.endswith(".parquet"))
    path = os.path.join(published, "trips_2024-05.parquet")
    os.rename(os.path.join(published, "_tmp", part), path)
    read = files.scan_trips(spark, path, provenance=True)
    assert files.select_month(read, 2024, 5).count() == 13
    lacking = os.path.join(scratch_dir, "lacking")
    raw_frame(spark).drop("fare_amount").write.parquet(lacking)
    with pytest.raises(ValueError, match="fare_amount"):
        files.scan_trips(spark, lacking)


def test_one_of_many_files_lacks_a_column(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "many files")  # the blank is encoded in file addresses
    raw = raw_frame(spark).withColumn("part", F.monotonically_increasing_id())
    raw.repartition(13, "part").drop("part").write.option("maxRecordsPerFile", 1).parquet(folder)
    read = files.scan_trips(spark, folder)
    assert len(read.inputFiles()) > files.FEW_FILES and read.count() == 13
    assert files.landed_files(spark, folder, ["2024-01", "2024-02"]).keys() == {"2024-01"}
    assert files.scan_trips(spark, files.landed_files(spark, folder, ["2024-01"])["2024-01"]).count() == 13
    raw_frame(spark).drop("fare_amount").limit(1).write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match="fare_amount"):
        files.scan_trips(spark, folder)


def test_hourly_mart_follows_new_zones(spark, place):
    wh, land, _, ck = place
    few = files.zone_lookup_frame(zone_lookup_frame(spark, ZONES[:1]))
    every = files.zone_lookup_frame(zone_lookup_frame(spark))
    wh.ensure_tables()
    loads.seed_dimensions(wh, few)
    facts = loads.month_batch(raw_frame(spark).select("*", F.lit("f").alias("_file_path"), F.monotonically_increasing_id().alias("_row_index")), "2023-12", 1)
    wh.append("fact_trip", facts)
    spark.catalog.refreshTable(wh.name("fact_trip"))
    write_landing(spark, land, {"trips_2024-01.parquet": raw_rows()})
    incremental_hourly_mart(wh, land, few, ck).collect()
    mart = incremental_hourly_mart(wh, land, every, ck)
    dims = StarDimensions.of(spark, wh.table("dim_location"))
    fresh = marts.trips_by_hour(enrich.fct_trips(enrich.enriched_trips(wh.table("fact_trip"), dims)))
    assert [tuple(r) for r in mart.collect()] == [tuple(r) for r in fresh.collect()]


def test_a_broken_staging_view_fails_only_its_own_checks(spark, place):
    wh, land, zones, ck = place
    write_landing(spark, land, {"trips_2024-01.parquet": raw_rows()})
    ingest_new_files(wh, land, zones, ck)
    publish.publish_views(wh, row_counts=False)
    sound = {tuple(r)[:3]: r.failures for r in monthly.write_quality_report(wh).collect()}
    spark.sql(f"CREATE OR REPLACE VIEW {publish.STAGING}.stg_dim_vendor AS SELECT * FROM {wh.name('dim_vendor')} "
              f"UNION ALL SELECT * FROM {wh.name('dim_vendor')}")
    broken = {tuple(r)[:3]: r.failures for r in monthly.write_quality_report(wh).collect()}
    changed = {k[0] for k in sound if sound[k] != broken[k]}
    assert changed == {"stg_dim_vendor"}


def test_refused_and_accepted_batches_are_reported(spark, place):
    wh, land, zones, _ = place
    rows = raw_rows()
    odd = list(rows[0])
    odd[7] = 999
    write_landing(spark, land, {"trips_2024-01.parquet": rows, "trips_2024-02.parquet": [*rows, tuple(odd)]})
    read = lambda month: files.scan_trips(spark, os.path.join(land, f"trips_{month}.parquet"), provenance=True)
    refused = loads.try_load_month(wh, read("2024-02"), "2024-02", zones).collect()
    assert {r.appended for r in refused} == {False} and len(refused) == 11
    assert [r.violation for r in refused if r.violation] == ["unknown_zone"] and wh.table("fact_trip").count() == 0
    taken = loads.try_load_month(wh, read("2024-01"), "2024-01", zones).collect()
    assert {(r.appended, r.violation) for r in taken} == {(True, None)}
    assert {r.trip_id for r in taken} == {r.trip_id for r in wh.table("fact_trip").collect()}
    more = loads.append_facts(wh, files.tag_source_month(read("2024-01")))
    assert more.count() == 20 and more.select("trip_id").distinct().count() == 20
