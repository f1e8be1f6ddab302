"""Helpers shared by the corpus operators: stored tables, text identity, word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType

from cabstar.plans.workspace import new_run_folder

MASK64 = (1 << 64) - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    The result no longer depends on the steps before it, so a lost executor
    costs a reread and not a recomputation.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_key(text: Column) -> Column:
    """A 128-bit identity of a whole text; NULL counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def signed(value: int) -> int:
    """The unsigned 64-bit value as the signed long that holds the same bits."""
    value &= MASK64
    return value - (1 << 64) if value >> 63 else value


def each_text(function: Callable[[bytes], object], returns: DataType) -> Callable[..., Column]:
    """A column function that applies `function` to each text's UTF-8 bytes.

    Texts are taken from the Arrow batch one at a time, so a batch with very
    long texts is never unpacked as a whole. NULL is passed as the empty text.
    """

    kind = to_arrow_type(returns)

    def over(texts: pa.Array) -> pa.Array:
        return pa.array([function(v.as_py() or b"") for v in texts.cast(pa.binary())], kind)

    return F.arrow_udf(over, returns)


def packed(text: Column) -> Column:
    """The text compressed, for joins that must carry whole texts through a shuffle."""
    return F.arrow_udf(_pack, BinaryType())(text)


def _pack(texts: pa.Array) -> pa.Array:
    press = zstandard.ZstdCompressor(level=1)
    return pa.array([press.compress(v.as_py() or b"") for v in texts.cast(pa.binary())], pa.binary())


def unpacked(value: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(value)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """A hash for every run of `length` consecutive word hashes, by its first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    factors = np.random.default_rng(seed).integers(0, 1 << 63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(count, np.uint64)
    for i, factor in enumerate(factors):
        total += words[i : i + count] * factor
    # the low bits of a sum of odd multiples are weak; fold the high ones in
    total ^= total >> np.uint64(32)
    return total * np.uint64(0x9E3779B97F4A7C15)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of Arrow batches one at a time."""
    for batch in batches:
        names = batch.schema.names
        for values in zip(*batch.columns, strict=True):
            yield {n: v.as_py() for n, v in zip(names, values, strict=True)}


def text_classes(docs: DataFrame, id_col: str, text_col: str, **features: Column) -> DataFrame:
    """One stored row per different text, so copies are worked on once.

    Columns: no (a unique long), text_key, copies (rows with that text), doc_id
    (smallest non-null id among them) and the given features of the text.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"), *[
        column.alias(name) for name, column in features.items()
    ])
    classes = rows.groupBy("text_key").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"),
        *[F.first(name).alias(name) for name in features],
    )
    return stored(classes.withColumn("no", F.monotonically_increasing_id()), "texts")


def with_texts(docs: DataFrame, id_col: str, text_col: str, facts: DataFrame, how: str) -> DataFrame:
    """Join facts about (doc_id, text_key) to the documents' compressed texts.

    Returns doc_id, packed and the facts; `facts` has one row per identity.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
        packed(F.col(text_col)).alias("packed"),
    )
    named = facts.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return texts.join(named, same, how).drop("_id", "_key", "text_key")


def of_every_copy(docs: DataFrame, id_col: str, text_col: str, facts: DataFrame) -> DataFrame:
    """Give facts about texts (by text_key) to every document with that text."""
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key")).distinct()
    return rows.join(facts, "text_key")
