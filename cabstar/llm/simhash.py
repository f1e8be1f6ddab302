"""Near-copies by SimHash fingerprints and covering masks.

A document's fingerprint holds, per bit, the majority vote of its shingle
hashes. Two documents are linked when their fingerprints differ in at most
`radius` bits. Candidates come from a covering family of bit masks: whatever
`radius` bits two fingerprints differ in, one of the masks leaves all of
them out, so the pair meets in that mask's table. No pair can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cabstar.llm.common import each_text, signed, stored, text_key
from cabstar.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
BITS = 64
#: Tables up to this many fingerprints are compared as one array; larger ones are masked again.
SMALL_TABLE = 512


def fingerprint_of(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority fingerprint of a text, as a signed long; 0 for no words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles: Iterator[bytes] = iter([b" ".join(tokens)])
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint column of a text column; NULL counts as the empty text."""
    return each_text(lambda value: fingerprint_of(value, words), LongType())(text)


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """Bit masks over `positions` such that any `radius` of them are all left out by one mask.

    Every position gets a vector of radius + 1 bits, and every non-zero vector
    v gives a mask of the positions whose vector has an odd product with v.
    `radius` vectors never span the whole space, so some v is orthogonal to all.
    """
    kinds = 1 << (radius + 1)
    return [
        sum(1 << p for i, p in enumerate(positions) if ((i % kinds) & v).bit_count() & 1)
        for v in range(1, kinds)
    ]


def star_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every group of `prints` connected by steps of at most `radius` bits.

    One link per member to its group's first print: as many links as members,
    however many pairs are close.
    """
    rest = np.unique(prints)
    heads, members = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(rest) > 1:
        head, rest = rest[0], rest[1:]
        front = np.array([head])
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            step = 1 + (1 << 21) // len(rest)
            for i in range(0, len(front), step):
                apart = np.bitwise_count((front[i : i + step, None] ^ rest[None, :]).view(np.uint64))
                near |= (apart <= radius).any(axis=0)
            front, rest = rest[near], rest[~near]
            heads.append(np.full(len(front), head))
            members.append(front)
    return np.concatenate(heads), np.concatenate(members)


def _keyed(prints: DataFrame, masks: Column) -> DataFrame:
    return prints.select("print", F.explode(masks).alias("mask")).withColumn(
        "key", F.col("print").bitwiseAND(F.col("mask"))
    )


def _shared(keyed: DataFrame) -> DataFrame:
    """Rows of the tables' keys that several fingerprints have, with their number."""
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    return keyed.join(sizes, ["mask", "key"])


def _small_links(shared: DataFrame, radius: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [star_links(v.values.to_numpy(), radius) for v in batch.column("prints")]
            for i in range(0, len(found), 1000):
                a, b = (np.concatenate(x) for x in zip(*found[i : i + 1000], strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    groups = shared.where(F.col("n") <= SMALL_TABLE).groupBy("mask", "key").agg(F.collect_list("print").alias("prints"))
    return groups.select("prints").mapInArrow(compare, "a bigint, b bigint")


def near_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `radius` bits of each other.

    A key shared by more than SMALL_TABLE fingerprints is masked a second time
    over the bits its mask leaves free. What still agrees then can differ only
    in the few bits left, so such a group has a fixed largest size (2^16 for
    radius 3) whatever the corpus holds.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = star_links(group["print"].to_numpy(), radius)
        return pd.DataFrame({"a": a, "b": b})

    masks = covering_masks(list(range(BITS)), radius)
    wider = F.create_map(*[
        part
        for mask in masks
        for part in (
            F.lit(signed(mask)),
            F.array(*[
                F.lit(signed(mask | more))
                for more in covering_masks([p for p in range(BITS) if not mask >> p & 1], radius)
            ]),
        )
    ])
    first = _shared(_keyed(prints, F.array(*[F.lit(signed(m)) for m in masks])))
    crowded = first.where(F.col("n") > SMALL_TABLE).select("print", "mask")
    second = _shared(
        crowded.select("print", F.explode(wider[F.col("mask")]).alias("mask")).distinct()
        .withColumn("key", F.col("print").bitwiseAND(F.col("mask")))
    )
    dense = (
        second.where(F.col("n") > SMALL_TABLE).select("mask", "key", "print")
        .groupBy("mask", "key").applyInPandas(compare, "a bigint, b bigint")
    )
    return _small_links(first, radius).unionByName(_small_links(second, radius)).unionByName(dense)


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, radius: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: doc_id, text_key (binary identity of the
    text), print (the fingerprint as a long), component_id (smallest non-null
    doc_id of the group) and kept (true for one row identity per group: the
    smallest doc_id, then the smallest text_key; a NULL doc_id comes last).
    Rows repeated in full share that identity. NULL and empty texts have
    fingerprint 0 and are linked like any other. No rows in, no rows out.
    """
    marks = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
            fingerprint(F.col(text_col), words).alias("print"),
        ),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    prints = stored(marks.groupBy("print").agg(first), "prints")
    groups = connected_components(near_links(prints.select("print"), radius))
    labelled = prints.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    heads = labelled.groupBy("component").agg(F.min("first").alias("head"))
    named = labelled.join(heads, "component").select("print", "head")
    kept = F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_key") == F.col("head.text_key"))
    return marks.join(named, "print").select(
        "doc_id", "text_key", "print", F.col("head.doc_id").alias("component_id"), kept.alias("kept")
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with one row of every near-copy group, columns unchanged.

    The row kept is the one `near_copies` marks; of rows repeated in full one stays.
    """
    kept = (
        near_copies(docs, id_col, text_col, **options).where("kept")
        .select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key")).distinct()
    )
    keyed = docs.withColumn("_key", text_key(F.col(text_col)))
    same = F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_key") == F.col("_kept_key"))
    return keyed.join(kept, same).dropDuplicates(["_kept_id", "_kept_key"]).select(*[F.col(f"`{c}`") for c in docs.columns])
