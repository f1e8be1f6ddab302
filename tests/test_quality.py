"""Data checks on mutated tables: each mutation trips the expected check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cabstar.operators import audits, quality
from cabstar.plans.report import declared_checks, quality_report
from cabstar.sources.code_lists import dim_payment_type, dim_ratecode, dim_vendor
from cabstar.schemas import FACT_TRIP_SCHEMA


def _fact_rows():
    t = dt.datetime(2024, 1, 5, 8, 0)
    base = [1, 1, t, t + dt.timedelta(minutes=9), 1, 2.0, 1, "N", 1, 2, 1,
            10.0, 0.0, 0.5, 1.0, 0.0, 1.0, 2.5, 0.0, "2024-01"]
    rows = []
    for i in range(6):
        r = list(base)
        r[0] = i + 1
        rows.append(r)
    rows[1][9] = None      # NULL drop-off zone
    rows[2][8] = 999       # pickup zone without a zone row
    rows[3][5] = 0.0       # zero distance
    return [tuple(r) for r in rows]


def _relations(spark, vendor_rows=None):
    fact = spark.createDataFrame(_fact_rows(), FACT_TRIP_SCHEMA)
    zones = spark.createDataFrame([(1, "A", "Z1", "S"), (2, "B", "Z2", "S")],
                                  "location_id int, borough string, zone string, service_zone string")
    vendors = dim_vendor(spark) if vendor_rows is None else spark.createDataFrame(
        vendor_rows, "vendor_id int, vendor_name string")
    rels = {"dim_vendor": vendors, "dim_ratecode": dim_ratecode(spark),
            "dim_payment_type": dim_payment_type(spark), "dim_location": zones, "fact_trip": fact}
    rels.update({f"stg_{k}": v for k, v in list(rels.items())})
    return rels


def test_report_grades_the_mutations(spark):
    rows = {(r.relation, r.check_name, r.column_name): r
            for r in quality_report(_relations(spark)).collect()}
    assert len(rows) == len(declared_checks()) == 50
    assert rows[("fact_trip", "not_null", "do_location_id")].failures == 1
    assert rows[("stg_fact_trip", "relationships", "do_location_id")].failures == 0
    assert rows[("stg_fact_trip", "relationships", "pu_location_id")].failures == 1
    assert rows[("stg_fact_trip", "relationships", "pu_location_id")].status == "error"
    assert rows[("stg_fact_trip", "negative_distance", "trip_distance")].status == "warn"
    assert rows[("stg_fact_trip", "total_sum", "total_amount")].status == "pass"


def test_repeated_and_unknown_vendor_codes(spark):
    # vendor 1 three times and vendor 7 twice, made up for the test
    vendors = [(0, "Unknown"), (1, "A"), (1, "B"), (1, "C"), (2, "D"), (7, "X"), (7, "Y")]
    rows = {(r.relation, r.check_name, r.column_name): r.failures
            for r in quality_report(_relations(spark, vendors)).collect()}
    assert rows[("dim_vendor", "unique", "vendor_id")] == 2
    assert rows[("dim_vendor", "accepted_values", "vendor_id")] == 1


def test_generic_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (None, "c"), (None, "d")],
                               "k int, v string")
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [(1, 2)]
    nulls = {r.column_name: r.null_rows for r in quality.check_not_null(df).collect()}
    assert nulls == {"k": 2, "v": 1}
    bad = quality.check_accepted_values(df, {"k": [2]}).collect()
    assert [(r.column_name, r.value, r.rows) for r in bad] == [("k", 1, 2)]


def test_stored_duplicates_with_a_hot_group(spark):
    # one group of identical trips holds most of the rows; made up for the test
    rows = _fact_rows()
    hot = [tuple([1000 + i] + list(rows[0][1:])) for i in range(300)]
    twin = [tuple([5000] + list(rows[2][1:]))]
    all_rows = rows + hot + twin
    fact = spark.createDataFrame(all_rows, FACT_TRIP_SCHEMA)
    groups = {}
    for r in all_rows:
        groups.setdefault(r[1:], []).append(r[0])
    want = sorted((len(ids), sorted(ids)) for ids in groups.values() if len(ids) > 1)
    got = sorted((r.copies, list(r.trip_ids)) for r in audits.stored_duplicate_trips(fact).collect())
    assert got == want
    assert [c for c, _ in got] == [2, 303]


def test_anomaly_shares_add_up(spark):
    fact = spark.createDataFrame(_fact_rows(), FACT_TRIP_SCHEMA).withColumn(
        "fare_amount", F.when(F.col("trip_id") == 5, -50.0).otherwise(F.col("fare_amount")))
    rows = quality.anomalies_by_payment(fact).collect()
    per_rule = {}
    for r in rows:
        per_rule[r.rule] = per_rule.get(r.rule, 0) + r.share
    assert all(abs(v - 1.0) < 1e-12 for v in per_rule.values())
    assert {r.rule for r in rows} == {"negative_distance", "total_sum"}


def test_duplicate_search_keeps_rows_equal_under_grouping(spark):
    from cabstar.operators.audits import rows_that_may_repeat

    nan = float("nan")
    rows = [(1, nan, 0.0), (1, nan, -0.0), (2, 1.0, None), (2, 1.0, None), (3, 2.0, 1.0)]
    df = spark.createDataFrame(rows, "a int, b double, c double")
    kept = rows_that_may_repeat(df, ["a", "b", "c"])
    exact = df.groupBy("a", "b", "c").count().where("count > 1")
    narrowed = kept.groupBy("a", "b", "c").count().where("count > 1")
    assert sorted(r.a for r in narrowed.collect()) == sorted(r.a for r in exact.collect()) == [1, 2]
    assert kept.count() == 4
