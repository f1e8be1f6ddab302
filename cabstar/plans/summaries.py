"""A small stored summary of each month, from which any span of months is answered.

A month's summary holds its number of trips and two sketches, one of its
different routes and one of its trips' totals. Sketches merge, so spans of
months never need the trips again, and a replaced month renews its own summary only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from cabstar.operators.enrich import enriched_trips
from cabstar.operators.joins import StarDimensions
from cabstar.plans.warehouse import Warehouse
from cabstar.plans.workspace import stored

#: Sketch sizes: route counts within 5 % and ranks within 1 % with wide margins, also after merging.
ROUTES_LOG_SIZE, TOTALS_SIZE = 14, 1600

SUMMARY = StructType([
    StructField("total_viajes", LongType()), StructField("routes", BinaryType()), StructField("totals", BinaryType()),
    StructField("source_month", StringType()),
])


def month_summaries(trips: DataFrame) -> DataFrame:
    """One row for each source_month among the trips: its trip count and sketches."""
    route = F.shiftleft(F.col("pu_location_id").cast("long"), 32).bitwiseOR(F.col("do_location_id").cast("long"))
    return trips.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("total_viajes"), F.hll_sketch_agg(route, ROUTES_LOG_SIZE).alias("routes"),
        F.kll_sketch_agg_double("total_amount", TOTALS_SIZE).alias("totals"))


def summarize_months(wh: Warehouse, months: list[str] | None = None) -> DataFrame:
    """Renews the stored summaries of these months, or of all stored ones; returns all summaries.

    Only trips of the given months are read. A month without valid trips has no summary.
    """
    wh.ensure_table("month_summaries", SUMMARY)
    fact = wh.table("fact_trip")
    if months is None:
        held = fact.select("source_month").union(wh.table("month_summaries").select("source_month"))
        months = sorted(r[0] for r in held.distinct().collect())
    dims = StarDimensions.of(wh.spark, wh.table("dim_location"))
    trips = enriched_trips(fact.where(F.col("source_month").isin(months)), dims, keep=["source_month"])
    renewed = stored(month_summaries(trips), "summaries")
    for month in months:
        wh.replace_month("month_summaries", month, renewed.where(F.col("source_month") == month))
    wh.spark.catalog.refreshTable(wh.name("month_summaries"))
    return wh.table("month_summaries")


def span_figures(summaries: DataFrame) -> DataFrame:
    """Trips, different routes, median and 90th percentile of the total for every span of neighbouring months."""
    months = F.array(*[F.lit(r[0]) for r in summaries.select("source_month").distinct().orderBy("source_month").collect()])
    months = months.cast("array<string>")
    spans = summaries.withColumn("first_month", F.explode(F.filter(months, lambda m: m <= F.col("source_month"))))
    spans = spans.withColumn("last_month", F.explode(F.filter(months, lambda m: m >= F.col("source_month"))))
    merged = spans.groupBy("first_month", "last_month").agg(
        F.sum("total_viajes").alias("total_viajes"), F.hll_union_agg("routes").alias("routes"),
        F.kll_merge_agg_double("totals", TOTALS_SIZE).alias("totals"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("totals", F.lit(q))
    return merged.select(
        "first_month", "last_month", "total_viajes", F.hll_sketch_estimate("routes").alias("routes_estimate"),
        quantile(0.5).alias("total_p50"), quantile(0.9).alias("total_p90"))
