"""Loading one month from its published file into a warehouse that lasts between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.plans.loads import load_with_quarantine
from cabstar.plans.warehouse import Warehouse
from cabstar.sources.files import FILE_COL, scan_trips

CHUNKSIZE = 100_000


def load_published_month(
    spark: SparkSession, root: str, namespace: str, landing: str, zones: DataFrame, year: int, month: int,
    chunksize: int = CHUNKSIZE,
) -> Warehouse:
    """One run: reads the month's file alone and replaces what the warehouse at ``root`` held for it.

    The month is known from the file's name only. Column names match in any
    case; a file that lacks one fails the run before anything is written.
    Missing tables are created and absent keys seeded, the zones from ``zones``.
    Refused rows go to the quarantine with their reason. No written file holds
    more than ``chunksize`` rows.
    """
    tag = f"{year:04d}-{month:02d}"
    raw = scan_trips(spark, f"{landing}/*{tag}*.parquet", provenance=True)
    raw = raw.withColumn("source_file", F.regexp_extract(FILE_COL, rf"([^/]*{tag}[^/]*\.parquet)", 1))
    wh = Warehouse(spark, root, namespace)
    limit = "spark.sql.files.maxRecordsPerFile"
    before = spark.conf.get(limit)
    spark.conf.set(limit, chunksize)
    try:
        load_with_quarantine(wh, raw, tag, zones, replace=True)
    finally:
        spark.conf.set(limit, before)
    return wh
