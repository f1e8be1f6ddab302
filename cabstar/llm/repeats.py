"""Removing passages that occur more than once in a corpus.

Every run of `window` words contains a winnowed anchor, the smallest hash among
its short word runs, so two equal passages always share an anchor. All windows
around anchors found twice are hashed and counted; those that recur overlap and
join into maximal repeats, which are removed. Counting finds the same words as
extending each match word by word, without pairing up the documents that share
an anchor, whose number grows with the square of a common passage's copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cabstar.llm.common import (
    each_text, of_every_copy, run_hashes, text_classes, unpacked, with_texts, word_hashes,
)

WINDOW_WORDS = 35
ANCHOR_WORDS = 8

CLEANED = StructType([
    StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType()),
])


def _sliding(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every `width` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def _anchors(words: np.ndarray, window: int, short: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short runs, and for each window the smallest one inside it."""
    runs = run_hashes(words, short)
    if len(words) < window:
        return runs, np.empty(0, np.uint64)
    return runs, _sliding(np.minimum, runs, window - short + 1)


def anchor_values(text: bytes, window: int = WINDOW_WORDS, short: int = ANCHOR_WORDS) -> np.ndarray:
    """The text's anchors; one that stands at several places is listed twice."""
    runs, lowest = _anchors(word_hashes(text.split()), window, short)
    if not len(lowest):
        return np.empty(0, np.int64)
    edge = np.zeros(window - short, np.uint64)
    reached = _sliding(np.maximum, np.concatenate([edge, lowest, edge]), window - short + 1)
    values, places = np.unique(runs[reached == runs], return_counts=True)
    return np.concatenate([values, values[places > 1]]).view(np.int64)


def _seeded(words: np.ndarray, seeds: np.ndarray, window: int, short: int) -> np.ndarray:
    """First words of the windows whose anchor is among the seeds."""
    return np.flatnonzero(np.isin(_anchors(words, window, short)[1], seeds.view(np.uint64)))


def _cleaner(window: int, short: int) -> Callable[..., pa.Array]:
    def clean(packed: pa.Array, copies: pa.Array, seeds: pa.Array, alone: pa.Array) -> pa.Array:
        rows = []
        for text, n, found, single in zip(packed, copies, seeds, alone, strict=True):
            words = unpacked(text.as_py()).split()
            drop = np.zeros(len(words), bool)
            if (n.as_py() or 1) > 1:
                drop[:] = len(words) >= window
            elif found.is_valid:
                starts = _seeded(word_hashes(words), found.values.to_numpy(), window, short)
                if single.is_valid:
                    starts = np.setdiff1d(starts, single.values.to_numpy(), assume_unique=True)
                edges = np.zeros(len(words) + 1, np.int64)
                edges[starts] += 1
                edges[starts + window] -= 1
                drop = np.cumsum(edges)[:-1] > 0
            kept = words if not drop.any() else [w for w, gone in zip(words, drop.tolist(), strict=True) if not gone]
            rows.append((len(words), int(drop.sum()), b" ".join(kept).decode()))
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
            names=CLEANED.names,
        )

    return clean


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    window: int = WINDOW_WORDS, short: int = ANCHOR_WORDS,
) -> DataFrame:
    """Remove every word covered by a `window`-word run that also starts elsewhere.

    "Elsewhere" includes the same document; runs are judged on the input, so
    all occurrences go. Words are separated by ASCII white space and compared
    unchanged. Returns one row per input row: doc_id, n_words, n_removed and
    kept_text (the words left, joined by one space). NULL and empty texts have
    no words; texts shorter than a window keep all of theirs; repeated rows
    count as separate documents. Windows are compared by 64-bit hashes.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, no, seeds in zip(*(batch.column(c) for c in ("packed", "no", "seeds")), strict=True):
                words = word_hashes(unpacked(text.as_py()).split())
                starts = _seeded(words, seeds.values.to_numpy(), window, short)
                hashes = run_hashes(words, window, seed=2)[starts].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(np.full(len(starts), no.as_py())), pa.array(starts.astype(np.int32))],
                    ["hash", "no", "start"],
                )

    anchors = each_text(lambda text: anchor_values(text, window, short), ArrayType(LongType()))
    texts = text_classes(docs, id_col, text_col, anchors=anchors(F.col(text_col)))
    places = texts.select("no", F.explode("anchors").alias("anchor"))
    shared = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    seeds = places.join(shared, "anchor").groupBy("no").agg(F.collect_set("anchor").alias("seeds"))
    seeded = texts.select("no", "doc_id", "text_key", "copies").join(seeds, "no")

    found = with_texts(docs, id_col, text_col, seeded, "inner").select("packed", "no", "seeds")
    alone = (
        found.mapInArrow(windows, "hash bigint, no bigint, start int")
        .groupBy("hash").agg(F.count("*").alias("n"), F.min("no").alias("no"), F.min("start").alias("start"))
        .where("n = 1").groupBy("no").agg(F.collect_list("start").alias("alone"))
    )
    single = F.col("copies") == 1
    facts = (
        texts.select("no", "text_key", "copies").join(seeds, "no", "left").join(alone, "no", "left")
        .where(~single | F.col("seeds").isNotNull())
        .select("text_key", "copies", F.when(single, F.col("seeds")).alias("seeds"), F.when(single, F.col("alone")).alias("alone"))
    )
    clean = F.arrow_udf(_cleaner(window, short), CLEANED)
    every = with_texts(docs, id_col, text_col, of_every_copy(docs, id_col, text_col, facts), "left")
    return every.select("doc_id", clean("packed", "copies", "seeds", "alone").alias("out")).select("doc_id", "out.*")
