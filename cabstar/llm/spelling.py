"""Grouping spelling variants: words that differ by one letter, led by the common one.

Candidate pairs come from asymmetric chunks. The shorter word of a pair gives
disjoint chunks, the longer one all grams at the places where such a chunk can
stand after one edit, which moves it by one letter at most. An edit spares one
of two halves; since many words share a half, the other half is cut in two as
well and one of its parts joins the key. A pair therefore agrees on three
quarters of the word, and the words under one key differ only in the few
letters left, which bounds each key's group whatever the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.llm.common import stored

MIN_LETTERS, MIN_COUNT, COMMON = 6, 5, 5
#: Different words that a task counts in memory before it hands them on.
HELD_WORDS = 400_000

_LETTERS = bytes(c if chr(c).isascii() and chr(c).isalpha() or c >= 0xC0 else 32 for c in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The text's words in Latin-1, A-Z in lower case."""
    return text.decode("utf-8", "replace").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(
    docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
) -> DataFrame:
    """Words of at least `min_letters` letters that occur `min_count` times or more: word, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def handed_on() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in held], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(word for word in words_of(text.as_py() or b"") if len(word) >= min_letters)
                if len(held) >= HELD_WORDS:
                    yield handed_on()
                    held.clear()
        yield handed_on()

    found = docs.select(F.col(text_col).cast("binary")).mapInArrow(counted, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _ends(length: Column) -> list[tuple[Column, Column]]:
    """How many first and last letters each key holds, for a shorter word of that length."""
    half = F.floor(length / 2)
    part = F.floor((length - half) / 2)
    none = F.lit(0)
    return [(half + part, none), (half, part), (part, half), (none, half + part)]


def _key(word: Column, ends: tuple[Column, Column]) -> Column:
    first, last = (n.cast("int") for n in ends)
    return F.concat(F.substr(word, F.lit(1), first), F.lit(" "), F.substr(word, F.char_length(word) - last + 1, last))


def _keys(words: DataFrame, shorter_by: int | None) -> DataFrame:
    """Each word under its keys: its own chunks, or the grams that meet a word shorter by 0 or 1."""
    length = F.char_length("word") - (shorter_by or 0)
    keys = [F.struct(length.alias("length"), F.lit(i).alias("part"), _key(F.col("word"), ends).alias("letters"))
            for i, ends in enumerate(_ends(length))]
    return words.select("word", "n", F.explode(F.array(*keys)).alias("key"))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart: a, a_n, b, b_n.

    `words` has each word once, with n. Each pair appears once, the shorter
    word (of equal ones the first in order) as `a`.
    """
    chunks = _keys(words, None).select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    grams = _keys(words, 0).unionByName(_keys(words, 1)).select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    length, other = F.char_length("a"), F.char_length("b")
    ordered = (length < other) | ((length == other) & (F.col("a") < F.col("b")))
    # a pair can share several keys and is taken under the first of them
    earlier = F.lit(False)
    for i, ends in enumerate(_ends(length)[:-1]):
        earlier = earlier | ((F.col("key.part") > i) & (_key(F.col("a"), ends) == _key(F.col("b"), ends)))
    return (
        chunks.join(grams, "key").where(ordered).where(F.levenshtein("a", "b", 1) == 1).where(~earlier)
        .select("a", "a_n", "b", "b_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follows each word's form to the last one: word, root. Every step doubles the distance covered."""
    now = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(now.join(onward, "root", "left"), "roots")
        now = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return now


def spelling_forms(words: DataFrame, common: int = COMMON) -> DataFrame:
    """Each word's usual form: word, n, n_near, form, form_n, root.

    `words` has each word once, with its number of occurrences n. A word's form
    is its near word with the largest n (ties: first in code-point order) if
    that is at least `common` times as frequent, else NULL. `root` is the last
    form reached from word to form, the word itself without one. n_near counts
    the near words. An empty table gives an empty result.
    """
    pairs = near_pairs(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rarity"), "other")).alias("best"))
    best = F.struct(F.col("best.other").alias("form"), (-F.col("best.rarity")).alias("form_n"))
    usual = F.when(-F.col("best.rarity") >= common * F.col("n"), best)
    known = stored(
        words.join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), usual.alias("usual"))
        .select("word", "n", "n_near", "usual.*"),
        "forms",
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, common: int = COMMON,
) -> DataFrame:
    """The words of all documents with their spelling forms, as `spelling_forms` gives them.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z is lower-cased.
    NULL and empty texts have no words, repeated rows count each time, and
    invalid UTF-8 separates words.
    """
    return spelling_forms(stored(count_words(docs, text_col, min_letters, min_count), "words"), common)
