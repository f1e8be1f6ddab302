"""Physical plans: broadcast label joins, pushed filters, pruned columns, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

from cabstar import runs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_enriched_trips_uses_five_broadcast_joins(spark, small_dir):
    plan = plan_of(runs.enriched_trips(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan
    assert "GreaterThan(trip_distance,0.0)" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_hourly_mart_prunes_columns_and_aggregates_partially(spark, small_dir):
    plan = plan_of(runs.hourly_mart(spark, small_dir))
    scan = plan[plan.index("Scan parquet"):]
    schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "store_and_fwd_flag" not in schema and "trip_id" not in schema
    assert plan.count("HashAggregate") >= 2


def test_month_pick_filters_at_the_scan(spark, small_dir):
    plan = plan_of(runs.select_month(spark, small_dir))
    assert "EqualTo(source_file,trips_2024-03.parquet)" in plan


def test_known_code_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(runs.filter_known_codes(spark, small_dir))
    assert "In(VendorID" in plan and "In(payment_type" in plan


def test_reconciliation_reads_the_raw_rows_once(spark, small_dir):
    plan = plan_of(runs.month_reconciliation(spark, small_dir))
    assert plan.count("trip_records.parquet") == 1
