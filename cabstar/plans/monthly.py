"""The full monthly run: seed, ingest, publish, grade.

Every step is restart-safe on its own: seeding inserts only absent keys,
ingestion takes each landed file once (stream checkpoint) and replaces
whole months, views are replaced, marts and the report are overwritten.
Restarting the run after a stop at any step therefore converges to the
same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.operators.enrich import valid_trip_rule
from cabstar.operators.joins import StarDimensions, label_trips
from cabstar.plans.loads import seed_dimensions
from cabstar.plans.publish import STAGING, STAGING_VIEWS, refresh_marts
from cabstar.plans.report import quality_report
from cabstar.plans.warehouse import Warehouse
from cabstar.schemas import BASE_TABLES
from cabstar.streaming.ingest import ingest_new_files


def report_relations(wh: Warehouse) -> dict[str, DataFrame]:
    """Base tables by name and the published staging views as 'stg_' relations."""
    rels = {t: wh.table(t) for t in BASE_TABLES}
    for view, (table, _) in STAGING_VIEWS.items():
        rels[view] = wh.spark.table(f"{STAGING}.{view}")
    return rels


def write_quality_report(wh: Warehouse) -> DataFrame:
    """Grades the fifty checks and stores the report as ``<namespace>.quality_report``."""
    report = quality_report(report_relations(wh))
    report.write.mode("overwrite").option("path", wh.path("quality_report")).saveAsTable(
        wh.name("quality_report")
    )
    return wh.spark.table(wh.name("quality_report"))


def month_summary(wh: Warehouse) -> DataFrame:
    """Per stored month: stored rows, rows reaching the trip mart, quarantined rows."""
    fact = wh.table("fact_trip")
    dims = StarDimensions.of(wh.spark, wh.table("dim_location"))
    stored = fact.groupBy("source_month").agg(F.count(F.lit(1)).alias("stored_rows"))
    mart = label_trips(fact.where(valid_trip_rule()), dims).groupBy("source_month").agg(
        F.count(F.lit(1)).alias("mart_rows"))
    wh.ensure_quarantine()
    quarantined = wh.table("quarantine").groupBy("source_month").agg(
        F.count(F.lit(1)).alias("quarantined_rows"))
    return (
        stored.join(mart, "source_month", "left")
        .join(quarantined, "source_month", "left")
        .fillna(0, ["mart_rows", "quarantined_rows"])
        .select("source_month", "stored_rows", F.col("mart_rows").cast("long"),
                F.col("quarantined_rows").cast("long"))
        .orderBy("source_month")
    )


def monthly_refresh(wh: Warehouse, landing: str, zones: DataFrame,
                    checkpoint: str) -> DataFrame:
    """Seed dimensions, ingest new files, rebuild views and marts, grade the data."""
    seed_dimensions(wh, zones)
    ingest_new_files(wh, landing, zones, checkpoint)
    refresh_marts(wh).collect()
    write_quality_report(wh)
    return month_summary(wh)
