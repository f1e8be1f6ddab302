"""Running aggregates over landed trip files with Structured Streaming.

Aggregation state lives in the stream's checkpoint, so a restart resumes
the totals without counting any row twice. Complete-mode results are
written with overwrite after every micro-batch, which is idempotent when
a batch is replayed; the late-row job uses a watermark and an append-only
file sink, which is exactly-once by its own commit log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions import charge_total, to_money
from cabstar.operators.enrich import valid_trip_rule
from cabstar.operators.joins import StarDimensions, label_trips
from cabstar.operators.normalize import known_codes, loadable_trips
from cabstar.streaming.ingest import landed_stream


def valid_stream_rows(raw: DataFrame, dims: StarDimensions) -> DataFrame:
    """Streamed raw rows that are loadable, labelled and pass the validity rules."""
    shaped = loadable_trips(raw)
    return label_trips(shaped, dims).where(valid_trip_rule()).withColumn(
        "total_amount", charge_total()
    )


def write_complete(agg: DataFrame, output: str, checkpoint: str) -> None:
    """Runs a complete-mode aggregate over everything landed, overwriting ``output``."""

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_hourly_trips(spark: SparkSession, landing: str, dims: StarDimensions,
                        output: str, checkpoint: str) -> DataFrame:
    """Valid trips and revenue per one-hour pickup window, no row dropped as late."""
    rows = valid_stream_rows(landed_stream(spark, landing, provenance=False), dims)
    agg = rows.groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("total_viajes"),
        F.sum(to_money("total_amount")).alias("revenue"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "total_viajes", "revenue",
    )
    write_complete(agg, output, checkpoint)
    out = spark.read.parquet(output)
    return out.select(
        "window_start", "window_end", "total_viajes",
        F.round("revenue", 2).cast("double").alias("ingreso_total"),
    ).orderBy("window_start")


def stream_zone_revenue(spark: SparkSession, landing: str, dims: StarDimensions,
                        output: str, checkpoint: str) -> DataFrame:
    """Running valid trips and revenue per pickup zone code."""
    rows = valid_stream_rows(landed_stream(spark, landing, provenance=False), dims)
    agg = rows.groupBy("pu_location_id", "partida").agg(
        F.count(F.lit(1)).alias("total_viajes"),
        F.sum(to_money("total_amount")).alias("revenue"),
    )
    write_complete(agg, output, checkpoint)
    out = spark.read.parquet(output)
    return out.select(
        F.col("pu_location_id").cast("int"), "partida", "total_viajes",
        F.round("revenue", 2).cast("double").alias("ingreso_total"),
    ).orderBy("pu_location_id")


def quality_counts(raw: DataFrame) -> DataFrame:
    """Per landed file: raw rows, unknown-code rows and, among the others,
    rows with distance <= 0, drop-off at or before pickup, and total <= 0.

    NaN charges and distances count as NULL, and a NULL operand counts
    nowhere. Works on a batch or a streaming DataFrame.
    """
    from cabstar.functions import nan_to_null
    from cabstar.schemas import CHARGES, RAW_TO_FACT

    charges = [nan_to_null(c) for c in
               [src for src, dst in RAW_TO_FACT if dst in CHARGES]]
    total = charges[0]
    for c in charges[1:]:
        total = total + c
    k = known_codes()
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~k).alias("unknown_code_rows"),
        F.count_if(k & (nan_to_null("trip_distance") <= 0)).alias("distance_le0"),
        F.count_if(k & (F.col("tpep_dropoff_datetime") <= F.col("tpep_pickup_datetime")))
        .alias("duration_le0"),
        F.count_if(k & (total <= 0)).alias("total_le0"),
    )


def stream_quality_counts(spark: SparkSession, landing: str, output: str,
                          checkpoint: str) -> DataFrame:
    """Running data-quality counts per landed file (see :func:`quality_counts`)."""
    raw = landed_stream(spark, landing, provenance=False)
    write_complete(quality_counts(raw), output, checkpoint)
    return spark.read.parquet(output).orderBy("source_file")


def _epoch() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def wall_clock_instant(c: str | Column) -> Column:
    """A wall-clock TIMESTAMP_NTZ as the instant with the same reading in UTC.

    Watermarks need an instant type; reading the wall clock as UTC keeps
    hours aligned to wall-clock hours whatever the session time zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), col))


def instant_wall_clock(c: str | Column) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    col = F.col(c) if isinstance(c, str) else c
    secs = (F.unix_micros(col) / F.lit(1_000_000)).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def stream_late_rows(spark: SparkSession, landing: str, dims: StarDimensions, output: str,
                     checkpoint: str, lateness: str = "2 hours",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly valid-trip counts with a lateness bound; rows behind the watermark drop.

    A window is written once the watermark (latest pickup seen minus
    ``lateness``) passes its end, to an append-only Parquet sink, and its
    state is released. Rows within the lateness bound are always counted;
    a row for a window that has been written is dropped rather than
    reopening it (Spark releases closed windows at the end of every run at
    the latest). Windows still open when the landed files run out are
    written by a later run, once newer files move the watermark past them.
    All files that have landed since the last run are one delivery and one
    micro-batch, so how a delivery is split into files makes no difference.
    """
    raw = landed_stream(spark, landing, provenance=False,
                        max_files_per_trigger=max_files_per_trigger)
    rows = valid_stream_rows(raw, dims).withColumn(
        "_event", wall_clock_instant("tpep_pickup_datetime")
    ).withWatermark("_event", lateness)
    agg = rows.groupBy(F.window("_event", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("total_viajes")
    ).select(F.col("w.start").alias("_start"), F.col("w.end").alias("_end"), "total_viajes")
    query = (
        agg.writeStream.outputMode("append").format("parquet")
        .option("path", output).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    out = spark.read.parquet(output)
    return out.select(
        instant_wall_clock("_start").alias("window_start"),
        instant_wall_clock("_end").alias("window_end"),
        "total_viajes",
    ).orderBy("window_start")
