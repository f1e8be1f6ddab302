"""From raw landed rows to rows shaped like the stored fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions import nan_to_null
from cabstar.operators.joins import broadcast_if_small
from cabstar.schemas import RAW_TO_FACT, TRIP_SCHEMA
from cabstar.sources.code_lists import (
    KNOWN_PAYMENT_TYPES,
    KNOWN_RATECODE_IDS,
    KNOWN_VENDOR_IDS,
)
from cabstar.sources.files import FILE_COL, ROW_COL

# Longest file list that is broadcast to the tasks, at 16 bytes a file.
FILE_LIST_BROADCAST = 10_000_000


def known_codes_filter(vendor: str = "VendorID", ratecode: str = "RatecodeID",
                       payment: str = "payment_type") -> Column:
    """The allow-lists as a filter (NULL filters the row out); pushed to the scan."""
    return (
        F.col(vendor).isin(KNOWN_VENDOR_IDS)
        & F.col(ratecode).isin(KNOWN_RATECODE_IDS)
        & F.col(payment).isin(KNOWN_PAYMENT_TYPES)
    )


def known_codes(vendor: str = "VendorID", ratecode: str = "RatecodeID",
                payment: str = "payment_type") -> Column:
    """True when all three codes are in their allow-lists, False otherwise (NULL included)."""
    return F.coalesce(known_codes_filter(vendor, ratecode, payment), F.lit(False))


def filter_known_codes(raw: DataFrame) -> DataFrame:
    """Raw rows whose vendor, rate code and payment type are all known codes."""
    return raw.where(known_codes_filter())


def normalize_columns(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The eighteen trip columns, five renamed to snake case; the file's total dropped.

    ``keep`` names extra columns (such as ``source_month``) carried after them.
    """
    cols = [F.col(src).alias(dst) for src, dst in RAW_TO_FACT]
    return raw.select(*cols, *(keep or []))


def conform_types(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Casts normalized columns to the stored types.

    Codes and passenger counts become int with the same whole values,
    NaN in any double column becomes NULL, everything else is unchanged.
    """
    cols = []
    for field in TRIP_SCHEMA.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "double":
            c = nan_to_null(c.cast("double"))
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return trips.select(*cols, *(keep or []))


def loadable_trips(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw rows passing the allow-lists, normalized and typed for the fact table."""
    keep = keep or []
    return conform_types(normalize_columns(filter_known_codes(raw), keep), keep)


def file_sizes(landed: DataFrame) -> DataFrame:
    """Rows of each landed file up to its last one in ``landed``; reads no data column."""
    return landed.groupBy(FILE_COL).agg((F.max(ROW_COL) + 1).alias("_rows"))


def with_surrogate_key(rows: DataFrame, base: int | Column = 0,
                       name: str = "trip_id", files: DataFrame | None = None) -> DataFrame:
    """Adds a unique 64-bit key from each row's position in its landed file.

    ``rows`` must carry the ``_file_path`` and ``_row_index`` provenance
    columns of :func:`cabstar.sources.files.scan_trips`. Files are laid end to
    end in the order of their paths, and the key is ``base`` plus the row's
    place in that sequence: unique even for identical rows, the same whenever
    the same files are read, however the scan is split, and as dense as the
    files. The tasks get each file's start by a 64-bit hash of its path, so
    the rows are not shuffled. ``files`` may supply the landed files'
    provenance columns when ``rows`` is a filtered subset, so the file list
    does not repeat the filtering. The provenance columns are dropped.
    """
    earlier = Window.orderBy(FILE_COL).rowsBetween(Window.unboundedPreceding, -1)
    starts = file_sizes(rows if files is None else files).select(
        F.xxhash64(FILE_COL).alias("_file"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")
    )
    starts = starts.groupBy("_file").agg(
        F.when(F.count("*") == 1, F.min("_start"))
        .otherwise(F.raise_error(F.lit("two landed files have paths with the same hash"))).alias("_start")
    )
    base_col = base if isinstance(base, Column) else F.lit(base).cast("long")
    keyed = rows.withColumn("_file", F.xxhash64(FILE_COL)).join(
        broadcast_if_small(starts, FILE_LIST_BROADCAST), "_file"
    )
    key = base_col + F.col("_start") + F.col(ROW_COL)
    return keyed.withColumn(name, key.cast("long")).drop(FILE_COL, ROW_COL, "_file", "_start")
