"""Streaming ingestion and running aggregates over landed files, with restarts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from cabstar.operators import enrich, marts
from cabstar.operators.joins import StarDimensions
from cabstar.plans.warehouse import Warehouse
from cabstar.sources import files
from cabstar.streaming import aggregates
from cabstar.streaming.incremental import incremental_hourly_mart
from cabstar.streaming.ingest import ingest_new_files
from tests.fixtures import raw_rows, write_landing, zone_lookup_frame


def _shift(rows, month):
    """The same trips landed as another month's file."""
    out = []
    for r in rows:
        r = list(r)
        r[19] = f"trips_{month}.parquet"
        out.append(tuple(r))
    return out


def _setup(spark, folder):
    land = os.path.join(folder, "landing")
    os.makedirs(land)
    write_landing(spark, land, {"trips_2024-01.parquet": raw_rows()})
    wh = Warehouse(spark, os.path.join(folder, "wh"), f"s_{uuid.uuid4().hex[:8]}")
    zones = files.zone_lookup_frame(zone_lookup_frame(spark))
    return land, wh, zones


def test_ingest_takes_each_file_once_across_restarts(spark, scratch_dir):
    land, wh, zones = _setup(spark, scratch_dir)
    ck = os.path.join(scratch_dir, "ck")
    first = ingest_new_files(wh, land, zones, ck).count()
    assert first == 10
    assert ingest_new_files(wh, land, zones, ck).count() == 10
    write_landing(spark, land, {"trips_2024-02.parquet": _shift(raw_rows(), "2024-02")})
    fact = ingest_new_files(wh, land, zones, ck)
    months = {r.source_month: r.n for r in fact.groupBy("source_month")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert months == {"2024-01": 10, "2024-02": 10}
    q = wh.table("quarantine").groupBy("source_month").count().collect()
    assert {r.source_month: r["count"] for r in q} == {"2024-01": 3, "2024-02": 3}


def test_replayed_month_replaces_instead_of_adding(spark, scratch_dir):
    land, wh, zones = _setup(spark, scratch_dir)
    ingest_new_files(wh, land, zones, os.path.join(scratch_dir, "ck1"))
    fact = ingest_new_files(wh, land, zones, os.path.join(scratch_dir, "ck2"))
    assert fact.count() == 10


def test_stream_aggregates_match_batch_results(spark, scratch_dir):
    land, _, zones = _setup(spark, scratch_dir)
    write_landing(spark, land, {"trips_2024-02.parquet": _shift(raw_rows(), "2024-02")})
    dims = StarDimensions.of(spark, zones)
    out = os.path.join(scratch_dir, "out")
    hourly = aggregates.stream_hourly_trips(spark, land, dims, out + "1", out + "ck1")
    assert sum(r.total_viajes for r in hourly.collect()) == 8
    by_zone = {r.pu_location_id: (r.total_viajes, r.ingreso_total) for r in
               aggregates.stream_zone_revenue(spark, land, dims, out + "2", out + "ck2").collect()}
    assert by_zone == {1: (2, 28.0), 2: (2, 43.0), 3: (2, 88.0), 4: (2, 9.0)}
    quality = {r.source_file: tuple(r)[1:] for r in
               aggregates.stream_quality_counts(spark, land, out + "3", out + "ck3").collect()}
    assert quality["trips_2024-01.parquet"] == (13, 3, 1, 2, 1)


def test_incremental_hourly_mart_equals_rebuild(spark, scratch_dir):
    land, wh, zones = _setup(spark, scratch_dir)
    wh.ensure_tables()
    write_landing(spark, land, {"trips_2024-02.parquet": _shift(raw_rows()[:6], "2024-02")})
    mart = incremental_hourly_mart(wh, land, zones, os.path.join(scratch_dir, "ck"))
    dims = StarDimensions.of(spark, wh.table("dim_location"))
    fresh = marts.trips_by_hour(enrich.fct_trips(enrich.enriched_trips(wh.table("fact_trip"), dims)))
    assert [tuple(r) for r in mart.collect()] == [tuple(r) for r in fresh.collect()]


def test_late_rows_behind_the_watermark_are_dropped(spark, scratch_dir):
    import datetime as dt

    def trip(ts, name):
        r = list(raw_rows(name)[0])
        r[1] = ts
        r[2] = ts + dt.timedelta(minutes=10)
        return tuple(r)

    day = dt.datetime(2024, 1, 10, 10, 5)
    land = os.path.join(scratch_dir, "landing")
    os.makedirs(land)
    zones = files.zone_lookup_frame(zone_lookup_frame(spark))
    dims = StarDimensions.of(spark, zones)
    out = os.path.join(scratch_dir, "late")
    write_landing(spark, land, {"trips_2024-01.parquet": [
        trip(day, "trips_2024-01.parquet"), trip(day, "trips_2024-01.parquet"),
        trip(day + dt.timedelta(days=1), "trips_2024-01.parquet")]})
    first = aggregates.stream_late_rows(spark, land, dims, out, out + "_ck", lateness="2 hours")
    assert [r.total_viajes for r in first.collect()] == [2]
    # a later file with a trip inside the window the first run already closed
    write_landing(spark, land, {"trips_2024-02.parquet": [
        trip(day + dt.timedelta(minutes=20), "trips_2024-02.parquet")]})
    rows = aggregates.stream_late_rows(spark, land, dims, out, out + "_ck",
                                       lateness="2 hours").collect()
    assert [(r.window_start, r.window_end, r.total_viajes) for r in rows] == [
        (dt.datetime(2024, 1, 10, 10, 0), dt.datetime(2024, 1, 10, 11, 0), 2)]


def test_monthly_run_converges_when_rerun(spark, scratch_dir):
    from cabstar.plans.monthly import monthly_refresh
    from cabstar.plans.publish import refresh_marts

    land, wh, zones = _setup(spark, scratch_dir)
    ck = os.path.join(scratch_dir, "ck")
    first = [tuple(r) for r in monthly_refresh(wh, land, zones, ck).collect()]
    assert first == [("2024-01", 10, 4, 3)]
    again = [tuple(r) for r in monthly_refresh(wh, land, zones, ck).collect()]
    assert again == first
    report = spark.table(wh.name("quality_report")).collect()
    assert len(report) == 50
    marts = {r.relation: r.row_count for r in refresh_marts(wh).collect()}
    assert marts["marts.fct_trips"] == 4 and marts["staging.stg_fact_trip"] == 10
