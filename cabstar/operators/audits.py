"""Audits of landed and stored trips: duplicates, stray dates, name clashes, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.functions import file_month
from cabstar.operators.enrich import valid_trip_rule
from cabstar.operators.joins import StarDimensions, with_label_flag
from cabstar.operators.normalize import conform_types, known_codes, normalize_columns
from cabstar.schemas import FACT_TRIP_COLUMNS, RAW_TRIP_COLUMNS

# Salt buckets used to split one group's key list before the final merge.
KEY_LIST_SALTS = 64


def _hash_key(df: DataFrame, cols: list[str]):
    """A 64-bit hash of the columns that agrees wherever grouping sees equal rows.

    Doubles are normalised first (every NaN alike, -0.0 as 0.0), as Spark
    does for grouping keys.
    """
    types = dict(df.dtypes)
    parts = []
    for c in cols:
        col = F.col(c)
        if types[c] in ("double", "float"):
            col = F.when(F.isnan(col), F.lit(float("nan"))).otherwise(col + F.lit(0.0))
        parts.append(col)
    return F.xxhash64(*parts)


def rows_that_may_repeat(df: DataFrame, cols: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``cols`` might occur more than once.

    A first pass counts a 64-bit hash of ``cols`` per row (16 bytes per row
    cross the shuffle instead of whole rows), and only rows whose hash
    repeats are kept. Equal rows always share a hash, so no repeated row is
    lost; hash collisions only add candidates, which the exact grouping
    afterwards discards.
    """
    key = _hash_key(df, cols)
    repeated = (
        df.select(key.alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select("_h")
    )
    return df.withColumn("_h", key).join(repeated, "_h", "left_semi").drop("_h")


def duplicate_trip_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows present two or more times, with their number of copies.

    Grouping treats NULLs as equal; NaN equals NaN because Spark normalizes
    NaN in grouping keys. Copies are counted per task before the shuffle.
    """
    return (
        raw.groupBy(*RAW_TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def stray_pickup_dates(raw: DataFrame) -> DataFrame:
    """Raw rows whose pickup month differs from their file's month, per file and month."""
    pickup_month = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    return (
        raw.where(pickup_month != file_month("source_file"))
        .groupBy("source_file", pickup_month.alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("source_file", "pickup_month")
    )


def zone_name_conflicts(zones: DataFrame) -> DataFrame:
    """(borough, zone) pairs shared by two or more distinct codes, with the codes."""
    return (
        zones.groupBy("borough", "zone")
        .agg(F.array_sort(F.collect_set("location_id")).alias("location_ids"))
        .where(F.size("location_ids") > 1)
        .orderBy(F.asc_nulls_last("borough"), F.asc_nulls_last("zone"))
    )


def stored_duplicate_trips(fact: DataFrame) -> DataFrame:
    """Groups of stored trips equal in every column but trip_id, with their keys.

    Rows are first narrowed to those that may repeat
    (:func:`rows_that_may_repeat`). Their key lists are built in two
    stages, per (group, salt) and then merged, so a group holding a large
    share of all rows is collected by many tasks rather than one.
    """
    cols = [c for c in FACT_TRIP_COLUMNS if c != "trip_id"]
    fact = rows_that_may_repeat(fact, cols)
    salt = F.pmod(F.xxhash64("trip_id"), F.lit(KEY_LIST_SALTS))
    partial = fact.groupBy(*cols, salt.alias("_salt")).agg(
        F.count(F.lit(1)).alias("_n"), F.collect_list("trip_id").alias("_ids")
    )
    merged = partial.groupBy(*cols).agg(
        F.sum("_n").alias("copies"), F.flatten(F.collect_list("_ids")).alias("_ids")
    )
    return merged.where(F.col("copies") > 1).select(
        "source_month", "tpep_pickup_datetime", "pu_location_id", "do_location_id",
        "copies", F.array_sort("_ids").alias("trip_ids"),
    )


def month_reconciliation(raw: DataFrame, dims: StarDimensions) -> DataFrame:
    """Per landed file: raw, unknown-code, loadable, valid and dropped rows.

    Valid rows are loadable rows that, labelled through the five joins,
    pass the validity rules. It is one pass over the raw rows: labels are
    marked with broadcast left joins, every count is a ``count_if`` of one
    grouped aggregate, and only partial counts are shuffled.
    """
    tagged = raw.withColumn("_known", known_codes())
    # codes of rows that fail the allow-lists are never joined; blank them
    # so the typed cast cannot trip over an out-of-range code
    for c in ("VendorID", "RatecodeID", "payment_type"):
        tagged = tagged.withColumn(c, F.when(F.col("_known"), F.col(c)))
    keep = ["source_file", "_known"]
    shaped = conform_types(normalize_columns(tagged, keep), keep)
    flagged = with_label_flag(shaped, dims)
    valid = F.col("_known") & F.col("_labelled") & F.coalesce(valid_trip_rule(), F.lit(False))
    counts = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~F.col("_known")).alias("unknown_code_rows"),
        F.count_if(valid).alias("valid_rows"),
    )
    return counts.select(
        "source_file", "raw_rows", "unknown_code_rows",
        (F.col("raw_rows") - F.col("unknown_code_rows")).alias("loadable_rows"),
        "valid_rows",
        (F.col("raw_rows") - F.col("unknown_code_rows") - F.col("valid_rows")).alias("dropped_rows"),
    ).orderBy("source_file")
