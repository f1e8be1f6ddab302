"""The star-schema pipeline on a hand-made month with one edge case per row."""

from __future__ import annotations

import pytest

from cabstar import runs
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def test_allow_lists_drop_unknown_codes(spark, tables):
    assert runs.read_fact(spark, tables).count() == 10
    counts = runs.count_loadable(spark, tables).collect()
    assert [(r.raw_rows, r.loadable_rows) for r in counts] == [(13, 10)]


def test_fct_trips_values(spark, tables):
    rows = runs.read_fct(spark, tables).orderBy("tpep_pickup_datetime").collect()
    got = [(r.trip_duration, r.total_amount, r.pickup_hour, r.pickup_day_number,
            r.pickup_day_name, r.pickup_month) for r in rows]
    assert got == [
        (0.5, 4.5, 0, 6, "Saturday ", 12),
        (10.5, 14.0, 8, 0, "Sunday   ", 1),
        (20.0, 21.5, 8, 1, "Monday   ", 1),
        (30.0, 44.0, 23, 3, "Wednesday", 1),
    ]


def test_hourly_mart(spark, tables):
    rows = [tuple(r) for r in runs.trips_by_hour(spark, tables).collect()]
    assert rows == [(0, 1, 4.5, 0.0, 1.01), (8, 2, 17.75, 1.0, 2.5), (23, 1, 44.0, 3.0, 10.0)]


def test_zone_mart_merges_shared_names_and_orders_ties(spark, tables):
    rows = [tuple(r) for r in runs.trips_by_zone(spark, tables).collect()]
    assert rows == [
        ("Beta", "Queens", 2, 65.5, 32.75, 6.5),
        ("Alpha", "Manhattan", 1, 14.0, 14.0, 2.0),
        (None, "Unknown", 1, 4.5, 4.5, 1.01),
    ]


def test_warning_checks_count_only_non_null_failures(spark, tables):
    assert tuple(runs.check_distance(spark, tables).first()) == (1, "warn")
    assert tuple(runs.check_duration(spark, tables).first()) == (2, "warn")
    assert tuple(runs.check_total(spark, tables).first()) == (1, "warn")


def test_reconciliation_explains_every_row(spark, tables):
    r = runs.month_reconciliation(spark, tables).first()
    assert (r.raw_rows, r.unknown_code_rows, r.loadable_rows, r.valid_rows, r.dropped_rows) == (
        13, 3, 10, 4, 6)


def test_marts_add_up_to_fct_trips(spark, tables):
    n = runs.read_fct(spark, tables).count()
    hourly = sum(r.total_viajes for r in runs.hourly_mart(spark, tables).collect())
    zones = sum(r.total_viajes for r in runs.zone_mart(spark, tables).collect())
    assert n == hourly == zones == 4


def test_quality_report_has_fifty_graded_checks(spark, tables):
    rows = runs.quality_report(spark, tables).collect()
    assert len(rows) == 50
    by = {(r.relation, r.check_name, r.column_name): r for r in rows}
    assert by[("stg_fact_trip", "negative_duration", "tpep_dropoff_datetime")].failures == 2
    assert by[("stg_fact_trip", "negative_duration", "tpep_dropoff_datetime")].status == "warn"
    assert by[("fact_trip", "unique", "trip_id")].status == "pass"
    assert all(r.status == "pass" for r in rows if r.severity == "error")
