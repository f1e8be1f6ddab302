"""Ingesting landed trip files exactly once with Structured Streaming.

The landing folder is read as a file stream with the declared raw schema.
The stream's checkpoint records which files were taken, so a restarted
job continues where it stopped. A micro-batch only names the months that
changed: each of them is built from all of its landed files and replaced
once, so a month may arrive in any number of files and deliveries, and a
replayed batch rewrites the same month instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions import file_month
from cabstar.plans.loads import load_rows, seed_dimensions
from cabstar.plans.warehouse import Warehouse
from cabstar.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA
from cabstar.sources.files import FILE_COL, ROW_COL, landed_files, scan_trips


def landed_stream(spark: SparkSession, landing: str, provenance: bool = True,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip rows of every file landing under ``landing`` (a folder or glob)."""
    reader = spark.readStream.schema(RAW_TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(landing).withColumn(
        "source_file", F.coalesce("source_file", F.col("_metadata.file_name"))
    )
    if provenance:
        df = df.select(
            *RAW_TRIP_COLUMNS,
            F.col("_metadata.file_path").alias(FILE_COL),
            F.col("_metadata.row_index").alias(ROW_COL),
        )
    return df


def months_in(batch: DataFrame) -> list[str]:
    """The file months present in a micro-batch; an error if a file name has none."""
    rows = batch.select("source_file", file_month("source_file").alias("m")).distinct().collect()
    unnamed = sorted({str(r["source_file"]) for r in rows if not r["m"]})
    if unnamed:
        raise ValueError(f"no month in the name of landed files: {', '.join(unnamed)}")
    return sorted({r["m"] for r in rows})


def run_available(stream: DataFrame, checkpoint: str,
                  per_batch: Callable[[DataFrame, int], None]) -> None:
    """Processes everything landed so far in micro-batches, then stops."""
    query = (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_new_files(wh: Warehouse, landing: str, zones: DataFrame, checkpoint: str,
                     max_files_per_trigger: int | None = None,
                     after_month: Callable[[str], None] | None = None) -> DataFrame:
    """Takes up each newly landed file once, rebuilding its month in fact_trip.

    Dimensions are seeded first. Broken rows go to the quarantine table
    with their reason. ``after_month`` runs after each month is written
    (for example to update incremental marts). Returns fact_trip read back.
    """
    seed_dimensions(wh, zones)
    wh.ensure_quarantine()

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        for month, paths in sorted(landed_files(wh.spark, landing, months_in(batch)).items()):
            landed = scan_trips(wh.spark, paths, provenance=True)
            load_rows(wh, landed.where(file_month("source_file") == month), month, replace=True)
            if after_month is not None:
                after_month(month)

    stream = landed_stream(wh.spark, landing, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, checkpoint, per_batch)
    wh.spark.catalog.refreshTable(wh.name("fact_trip"))
    return wh.table("fact_trip")
