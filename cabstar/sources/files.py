"""Reading landed trip files and the zone lookup.

Landed trip files are read with the declared raw schema rather than an
inferred one, so a file whose columns do not fit fails the read instead of
silently changing types. Provenance (the physical file and the row's
position in it) comes from Parquet's hidden ``_metadata`` column and is what
makes surrogate keys repeatable without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions import file_month
from cabstar.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA

FILE_COL = "_file_path"
ROW_COL = "_row_index"
#: So many footers are read faster one by one than by starting a job.
FEW_FILES = 8


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which columns each Parquet file holds; NULL if Arrow cannot open its store."""
    for batch in batches:
        columns = []
        for path in batch.column(0).to_pylist():
            try:
                store, name = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
                columns.append(pq.read_schema(name, filesystem=store).names)
            except (pa.ArrowInvalid, OSError):
                columns.append(None)
        yield pa.RecordBatch.from_arrays([pa.array(columns, pa.list_(pa.string()))], ["columns"])


def _column_sets(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The different sets of columns that Parquet files hold; tasks read the footers of many files."""
    if len(paths) > FEW_FILES:
        footers = spark.createDataFrame([(path,) for path in paths], "path string").mapInArrow(_footers, "columns array<string>")
        found = [row["columns"] for row in footers.distinct().collect()]
        if None not in found:
            return found
    return [spark.read.parquet(unquote(path)).columns for path in paths]


def scan_trips(spark: SparkSession, path: str | list[str], provenance: bool = False) -> DataFrame:
    """All landed raw trip rows under ``path`` (one or several), values exactly as landed.

    With ``provenance`` the physical file path and the row index inside it
    are added as ``_file_path`` and ``_row_index``. A file that lacks a
    declared column fails the read; only ``source_file`` may be absent, as
    in monthly files as published, and is then the file's own name.
    """
    df = spark.read.schema(RAW_TRIP_SCHEMA).parquet(*([path] if isinstance(path, str) else path))
    # Spark matches column names in any case unless told otherwise
    held = [{c.lower() for c in columns} for columns in _column_sets(spark, df.inputFiles())]
    missing = {c for cols in held for c in RAW_TRIP_COLUMNS if c.lower() not in cols} - {"source_file"}
    if missing:
        raise ValueError(f"landed files under {path} lack the columns {', '.join(sorted(missing))}")
    if any("source_file" not in cols for cols in held):
        df = df.withColumn("source_file", F.coalesce("source_file", F.col("_metadata.file_name")))
    if provenance:
        df = df.select(
            *RAW_TRIP_COLUMNS,
            F.col("_metadata.file_path").alias(FILE_COL),
            F.col("_metadata.row_index").alias(ROW_COL),
        )
    return df


def landed_files(spark: SparkSession, landing: str, months: list[str]) -> dict[str, list[str]]:
    """The landed files that hold rows of each month; reads the column ``source_file`` alone."""
    name = F.coalesce("source_file", F.col("_metadata.file_name"))
    rows = spark.read.schema(RAW_TRIP_SCHEMA).parquet(landing).select(
        file_month(name).alias("month"), F.col("_metadata.file_path").alias("path"))
    found = rows.where(F.col("month").isin(months)).groupBy("month").agg(F.collect_set("path").alias("paths"))
    return {row.month: sorted(map(unquote, row.paths)) for row in found.collect()}


def select_month(raw: DataFrame, year: int, month: int) -> DataFrame:
    """The rows of the landed file of one year and month, tagged with that month.

    Rows are picked by the file they came in, never by pickup date, so late
    and stray rows stay with their file. On a partitioned landing area the
    equality filter on ``source_file`` prunes files at the scan.
    """
    tag = f"{year:04d}-{month:02d}"
    name = f"trips_{tag}.parquet"
    return raw.where(F.col("source_file") == F.lit(name)).withColumn(
        "source_month", F.lit(tag)
    )


def tag_source_month(raw: DataFrame) -> DataFrame:
    """Adds ``source_month``, the 'YYYY-MM' in each row's file name."""
    return raw.withColumn("source_month", file_month("source_file"))


def zone_lookup_frame(lookup: DataFrame) -> DataFrame:
    """The zone lookup with its four columns named by position.

    The first column becomes the integer ``location_id``; a text field that
    is exactly 'N/A' or empty becomes NULL and all other text is kept as is.
    """
    first, borough, zone, service = lookup.columns[:4]

    def text(c: str, name: str):
        v = F.col(c).cast("string")
        return F.when(~v.isin("N/A", ""), v).alias(name)

    return lookup.select(
        F.col(first).cast("int").alias("location_id"),
        text(borough, "borough"),
        text(zone, "zone"),
        text(service, "service_zone"),
    )


def scan_zones(spark: SparkSession, path: str) -> DataFrame:
    """Reads a zone lookup stored as Parquet or CSV (with a header row)."""
    if path.lower().endswith(".csv"):
        raw = spark.read.option("header", True).csv(path)
    else:
        raw = spark.read.parquet(path)
    return zone_lookup_frame(raw)
