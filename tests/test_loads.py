"""Loading months into the warehouse: validation, quarantine, replacement, keys."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cabstar.plans import loads
from cabstar.plans.warehouse import Warehouse
from cabstar.sources import files
from tests.fixtures import raw_rows, write_landing, zone_lookup_frame


def _wh(spark, folder):
    return Warehouse(spark, os.path.join(folder, "wh"), f"t_{uuid.uuid4().hex[:8]}")


def _landed(spark, folder, rows, name="trips_2024-01.parquet"):
    land = os.path.join(folder, "landing")
    os.makedirs(land, exist_ok=True)
    write_landing(spark, land, {name: rows})
    return files.scan_trips(spark, os.path.join(land, name), provenance=True)


def _zones(spark):
    return files.zone_lookup_frame(zone_lookup_frame(spark))


def test_strict_load_appends_loadable_rows(spark, scratch_dir):
    wh = _wh(spark, scratch_dir)
    out = loads.load_month(wh, _landed(spark, scratch_dir, raw_rows()), "2024-01", _zones(spark))
    rows = out.collect()
    assert len(rows) == 10
    assert len({r.trip_id for r in rows}) == 10
    assert {r.source_month for r in rows} == {"2024-01"}


@pytest.mark.parametrize("mutation", ["unknown_zone", "long_flag"])
def test_strict_load_rejects_the_whole_batch(spark, scratch_dir, mutation):
    wh = _wh(spark, scratch_dir)
    rows = raw_rows()
    first = list(rows[0])
    if mutation == "unknown_zone":
        first[7] = 999
    else:
        first[6] = "YY"
    rows.append(tuple(first))
    wh.ensure_tables()
    with pytest.raises(loads.ConstraintViolation):
        loads.load_month(wh, _landed(spark, scratch_dir, rows), "2024-01", _zones(spark))
    assert wh.table("fact_trip").count() == 0


def test_quarantine_splits_every_row_once(spark, scratch_dir):
    wh = _wh(spark, scratch_dir)
    rows = raw_rows()
    bad_zone = list(rows[0])
    bad_zone[8] = 300
    long_flag = list(rows[1])
    long_flag[6] = "YES"
    rows += [tuple(bad_zone), tuple(long_flag), rows[0]]
    q = loads.load_with_quarantine(wh, _landed(spark, scratch_dir, rows), "2024-01",
                                   _zones(spark), replace=False)
    reasons = sorted(r.reason for r in q.collect())
    assert reasons == ["flag_too_long", "unknown_code", "unknown_code", "unknown_code",
                       "unknown_zone"]
    assert wh.table("fact_trip").count() + len(reasons) == len(rows)


def test_reload_replaces_only_its_month_and_is_repeatable(spark, scratch_dir):
    wh = _wh(spark, scratch_dir)
    wh.ensure_tables()
    zones = _zones(spark)
    raw = _landed(spark, scratch_dir, raw_rows())
    loads.seed_dimensions(wh, zones)
    other = loads.keyed_facts(raw, "2023-12", 1)
    wh.append("fact_trip", other)
    spark.catalog.refreshTable(wh.name("fact_trip"))
    before_other = sorted(tuple(r) for r in wh.table("fact_trip").collect())
    for _ in range(2):
        loads.load_with_quarantine(wh, raw, "2024-01", zones, replace=True)
        fact = wh.table("fact_trip")
        assert fact.where(F.col("source_month") == "2024-01").count() == 10
        kept = sorted(tuple(r) for r in fact.where(F.col("source_month") == "2023-12").collect())
        assert kept == before_other
        ids = [r.trip_id for r in fact.select("trip_id").collect()]
        assert len(ids) == len(set(ids)) == 20


def test_surrogate_keys_are_unique_and_repeatable(spark, scratch_dir):
    from cabstar.operators.normalize import with_surrogate_key

    rows = raw_rows() * 3
    raw = _landed(spark, scratch_dir, rows)
    first = with_surrogate_key(raw)
    keys = [r.trip_id for r in first.collect()]
    assert len(keys) == len(set(keys)) == len(rows)
    again = with_surrogate_key(raw.repartition(5))
    a = sorted(map(tuple, first.collect()), key=repr)
    b = sorted(map(tuple, again.collect()), key=repr)
    assert a == b


def test_seeding_twice_inserts_nothing_and_keeps_stored_names(spark, scratch_dir):
    wh = _wh(spark, scratch_dir)
    lookup = list(zone_lookup_frame(spark).collect())
    zones = files.zone_lookup_frame(zone_lookup_frame(
        spark, [tuple(r) for r in lookup] + [(5, "Bronx", "Gamma", "Boro Zone"),
                                             (5, "Bronx", "Gamma B", "Boro Zone")]))
    first = {r.dimension: r for r in loads.seed_dimensions(wh, zones).collect()}
    assert (first["dim_vendor"].rows_inserted, first["dim_ratecode"].rows_inserted,
            first["dim_payment_type"].rows_inserted, first["dim_location"].rows_inserted) == (
        3, 7, 7, 5)
    renamed = files.zone_lookup_frame(zone_lookup_frame(spark, [(1, "Elsewhere", "Other", "X")]))
    second = {r.dimension: r for r in loads.seed_dimensions(wh, renamed).collect()}
    assert all(r.rows_inserted == 0 for r in second.values())
    stored = {r.location_id: r.zone for r in wh.table("dim_location").collect()}
    assert stored[1] == "Alpha" and stored[4] is None and stored[5] in {"Gamma", "Gamma B"}


def test_chunked_write_bounds_rows_per_file(spark, scratch_dir):
    rows = loads.loadable_trips(files.tag_source_month(
        _landed(spark, scratch_dir, raw_rows() * 5)), keep=["source_month"])
    out = os.path.join(scratch_dir, "chunks")
    back = loads.chunked_write(spark, rows.coalesce(1), out, chunksize=7)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    sizes = [spark.read.parquet(os.path.join(out, f)).count()
             for f in os.listdir(out) if f.endswith(".parquet")]
    assert max(sizes) <= 7 and sum(sizes) == 50


def test_page_trips_returns_the_requested_slice(spark, scratch_dir):
    rows = loads.loadable_trips(_landed(spark, scratch_dir, raw_rows() * 4))
    page = loads.page_trips(rows, offset=5, limit=10).collect()
    full = loads.page_trips(rows, offset=0, limit=1000).collect()
    assert [r.position for r in page] == list(range(6, 16))
    assert [tuple(r)[1:] for r in page] == [tuple(r)[1:] for r in full[5:15]]
