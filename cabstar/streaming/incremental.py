"""An hourly demand mart kept current month by month.

The mart is the roll-up of a small table of exact partial sums per
(source_month, pickup_hour). Loading or replacing a month recomputes only
that month's partial rows, from that month's stored trips (a pruned
partition read), and replaces their partition; the mart itself is a
grouped sum over at most months x 24 rows. Sums are exact decimals, so the
roll-up equals the mart computed from scratch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.functions import mean_of_parts, to_money
from cabstar.operators.enrich import enriched_trips
from cabstar.operators.joins import StarDimensions
from cabstar.plans.loads import seed_dimensions
from cabstar.plans.warehouse import Warehouse, check_month
from cabstar.streaming.ingest import ingest_new_files

PARTS_TABLE = "mart_hour_parts"


def hour_parts(fact: DataFrame, dims: StarDimensions) -> DataFrame:
    """Exact partial sums of the hourly mart per stored month and pickup hour."""
    enriched = enriched_trips(fact, dims, keep=["source_month"])
    return enriched.groupBy("source_month", F.hour("tpep_pickup_datetime").cast("int")
                            .alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(to_money("total_amount")).alias("sum_total"),
        F.count("total_amount").alias("n_total"),
        F.sum(to_money("passenger_count")).alias("sum_pass"),
        F.count("passenger_count").alias("n_pass"),
        F.sum(to_money("trip_distance")).alias("sum_dist"),
        F.count("trip_distance").alias("n_dist"),
    )


def mart_from_parts(parts: DataFrame) -> DataFrame:
    """The hourly mart rolled up from partial sums."""
    return (
        parts.groupBy("pickup_hour")
        .agg(
            F.sum("trips").cast("long").alias("total_viajes"),
            mean_of_parts("sum_total", "n_total").alias("ingreso_promedio"),
            mean_of_parts("sum_pass", "n_pass").alias("pasajeros_promedio"),
            mean_of_parts("sum_dist", "n_dist").alias("distancia_promedio"),
        )
        .where(F.col("total_viajes") > 0)
        .orderBy("pickup_hour")
    )


class IncrementalHourlyMart:
    """The partial-sum table of one warehouse and the updates that keep it current."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.path = wh.path(PARTS_TABLE)

    def _dims(self) -> StarDimensions:
        return StarDimensions.of(self.wh.spark, self.wh.table("dim_location"))

    def exists(self) -> bool:
        """Whether a first build was completed; a half-written one has no success marker."""
        context = self.wh.spark.sparkContext
        marker = context._jvm.org.apache.hadoop.fs.Path(f"{self.path}/_SUCCESS")
        return marker.getFileSystem(context._jsc.hadoopConfiguration()).exists(marker)

    def build(self) -> None:
        """Builds the partial sums of every stored month (the starting point)."""
        parts = hour_parts(self.wh.table("fact_trip"), self._dims())
        parts.write.mode("overwrite").partitionBy("source_month").parquet(self.path)

    def update_month(self, month: str) -> None:
        """Recomputes one month's partial sums from its stored trips only.

        A marker row without an hour is always written with the month, so
        the month's partition is replaced even when no trip of it is valid.
        """
        check_month(month)
        fact = self.wh.table("fact_trip").where(F.col("source_month") == month)
        parts = hour_parts(fact, self._dims())
        marker = parts.limit(0).unionByName(
            self.wh.spark.range(1).select(
                *[F.lit(month).alias(f.name) if f.name == "source_month"
                  else F.lit(0).cast(f.dataType).alias(f.name) if f.name in ("trips",)
                  else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in parts.schema.fields]
            )
        )
        (parts.unionByName(marker).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_month").parquet(self.path))

    def mart(self) -> DataFrame:
        return mart_from_parts(self.wh.spark.read.parquet(self.path))


def incremental_hourly_mart(wh: Warehouse, landing: str, zones: DataFrame,
                            checkpoint: str) -> DataFrame:
    """Keeps the hourly mart current while landed files are ingested.

    The partial sums are built once from the stored trips; afterwards each
    ingested month updates only its own partial rows. New zones can make
    stored trips of any month valid, so they cause a new build.
    """
    gained = seed_dimensions(wh, zones).where("dimension = 'dim_location' and rows_inserted > 0")
    inc = IncrementalHourlyMart(wh)
    if not inc.exists() or not gained.isEmpty():
        inc.build()
    ingest_new_files(wh, landing, zones, checkpoint, after_month=inc.update_month)
    return inc.mart()
