"""Mining the phrases whose words occur together far more often than by chance.

Phrases are counted level by level: words, word pairs, then phrases of three
words and more. A phrase can only be frequent if its parts are, so each level
skips what holds an infrequent part. Which parts are frequent reaches the tasks
as a bitmap of fixed size, whatever the corpus; a bit shared by chance costs a
few counts and never loses a phrase. Phrases are tuples of word ids until the
frequent ones are known; only these are spelt out. Pairs and phrases of three
words, by far the most, are counted by sorting. Longer ones are counted in hash
tables under a shallow trie of word ids; a task hands on whole subtrees as
sorted runs when it holds too many phrases. The runs are merged by Spark.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from cabstar.llm.common import stored

MAX_WORDS, MIN_COUNT, TOP = 5, 100, 2000
#: The bitmap of frequent parts takes 8 MB.
BITS = 1 << 26
#: Phrases held by a task, entries of a hash table before it bursts, and words whose ids are remembered.
HELD_PHRASES, BURST, HELD_WORDS = 300_000, 10_000, 300_000
#: Words of running text that are looked at together.
BLOCK = 500_000

_ENDS = b".,;:!?\n\x0b\x0c\r"
_MARKED = bytes.maketrans(b"\t" + _ENDS, b" " + b"\n" * len(_ENDS))
_UNMARKED = bytes.maketrans(b"\t" + _ENDS, b" " * (1 + len(_ENDS)))
COUNTED = "lang string, phrase string, n bigint"
#: Phrases as the ids of their words, eight bytes each.
COUNTED_IDS = "ids binary, n bigint"


class PhraseTrie:
    """Counts tuples of word ids in hash tables, each for the phrases with one beginning.

    A table with more than `burst` phrases bursts into one for each next word.
    """

    def __init__(self, burst: int = BURST):
        self.burst, self.size = burst, 0
        self.tables: dict[tuple, dict[tuple, int]] = {}
        self._inner: set[tuple] = set()

    def _table(self, phrase: tuple) -> tuple[tuple, dict[tuple, int]]:
        start = phrase[:1]
        while start in self._inner and len(start) < len(phrase):
            start = phrase[: len(start) + 1]
        table = self.tables.get(start)
        if table is None:
            table = self.tables[start] = {}
        return start, table

    def add(self, phrase: tuple, n: int = 1) -> None:
        start, table = self._table(phrase)
        if phrase in table:
            table[phrase] += n
            return
        table[phrase] = n
        self.size += 1
        if len(table) > self.burst and len(start) < len(phrase):
            self._inner.add(start)
            for held, n in self.tables.pop(start).items():
                self._table(held)[1][held] = n

    def spilled(self, keep: int) -> Iterator[tuple[tuple, int]]:
        """Removes the largest tables until at most `keep` phrases are left; gives their phrases in order."""
        for start in sorted(self.tables, key=lambda s: -len(self.tables[s])):
            if self.size <= keep:
                return
            table = self.tables.pop(start)
            self.size -= len(table)
            yield from sorted(table.items())


def _rows(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else ((), (), ())
    kinds = (pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["lang", "phrase", "n"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            # invalid UTF-8 becomes the replacement character before words are told apart
            yield lang.as_py(), (text.as_py() or b"").decode("utf-8", "replace").encode().lower()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Counter[bytes]] = {}

    def handed_on() -> pa.RecordBatch:
        return _rows([(lang, word.decode(), n) for lang, words in held.items() for word, n in words.items()])

    for lang, text in _texts(batches):
        held.setdefault(lang, Counter()).update(filter(None, text.translate(_UNMARKED).split(b" ")))
        if sum(map(len, held.values())) > HELD_WORDS:
            yield handed_on()
            held.clear()
    yield handed_on()


def _word_id(lang: str, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh32_intdigest(lang)) or 1


def _joined(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that go on with one more word; a word's own id is its hash."""
    mixed = (phrases ^ (phrases >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words
    return mixed ^ (mixed >> np.uint64(32))


def _word_ids(langs: pa.Array, words: pa.Array) -> pa.Array:
    pairs = zip(langs.to_pylist(), words.cast(pa.binary()).to_pylist(), strict=True)
    return pa.array([array("Q", [_word_id(lang, word)]).tobytes() for lang, word in pairs], pa.binary())


def _hashes(phrases: pa.Array) -> pa.Array:
    """Hashes of phrases that have equally many words."""
    held = phrases.to_pylist()
    words = np.frombuffer(b"".join(held), np.uint64).reshape(len(held), len(held[0]) // 8 if held else 1)
    hashes = words[:, 0]
    for i in range(1, words.shape[1]):
        hashes = _joined(hashes, words[:, i])
    return pa.array(hashes.astype(np.int64))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of each phrase's `ids`; at most 8 MB reach the driver."""
    place = F.col("hash").bitwiseAND(BITS - 1) + 1
    parts = phrases.select(F.arrow_udf(_hashes, LongType())("ids").alias("hash")).groupBy(
        F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    width = 4096  # bytes of one built-in bitmap
    bits = np.zeros(BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits[(row.part - 1) * width : row.part * width] = np.frombuffer(row.bits, np.uint8)
    return bits


def _is_set(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = ids & np.uint64(BITS - 1)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


class _Words(dict):
    """Ids of one language's words; 0 for infrequent ones, which no frequent phrase holds, and for breaks."""

    def __init__(self, lang: str, bits: np.ndarray):
        super().__init__({b"\n": 0})
        self.lang, self.bits = lang, bits

    def __missing__(self, word: bytes) -> int:
        number = _word_id(self.lang, word)
        place = number % BITS
        if not self.bits[place >> 3] >> (place & 7) & 1:
            number = 0
        self[word] = number
        return number


class _Reader:
    """Turns a task's texts into blocks of word ids, with 0 between pieces and for infrequent words."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.known = bits, {}

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held, size = [np.zeros(1, np.uint64)], 0
        for lang, text in _texts(batches):
            if lang not in self.known:
                self.known[lang] = _Words(lang, self.bits)
            marked = text.translate(_MARKED).replace(b"\n", b" \n ") + b" \n"
            held.append(np.fromiter(map(self.known[lang].__getitem__, filter(None, marked.split(b" "))), np.uint64))
            size += len(held[-1])
            if size > BLOCK:
                yield np.concatenate(held)
                held, size = [np.zeros(1, np.uint64)], 0
                if sum(map(len, self.known.values())) > HELD_WORDS:
                    self.known.clear()
        yield np.concatenate(held)


def _pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word with its next, and whether both are frequent words of one piece."""
    return _joined(ids[:-1], ids[1:]), (ids[:-1] != 0) & (ids[1:] != 0)


def _triples(ids: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each three words in a row, and whether both of their pairs are frequent."""
    hashes, whole = _pairs(ids)
    whole &= _is_set(pairs, hashes)
    return _joined(hashes[:-1], ids[2:]), whole[:-1] & whole[1:]


def _sorted_run(words: list[np.ndarray]) -> pa.RecordBatch:
    """The different phrases in order with their number, from one array for each place in the phrase."""
    order = np.lexsort(words[::-1])
    phrases = np.stack([ids[order] for ids in words], axis=1)
    first = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1))[: len(phrases)])
    n = np.diff(first, append=len(phrases))
    ends = np.arange(len(first) + 1, dtype=np.int32) * np.int32(8 * len(words))
    ids = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(phrases[first])])
    return pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64())], ["ids", "n"])


def _short_counter(words: np.ndarray, pairs: np.ndarray | None = None):
    """A function that counts word pairs, or phrases of three words given the frequent pairs, in sorted runs."""
    places = range(2 if pairs is None else 3)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [[np.empty(0, np.uint64)] for _ in places], 0
        for ids in _Reader(words).blocks(batches):
            _, whole = _pairs(ids) if pairs is None else _triples(ids, pairs)
            starts = np.flatnonzero(whole)
            for i in places:
                held[i].append(ids[starts + i])
            size += len(starts)
            if size > 2 * BLOCK:
                yield _sorted_run([np.concatenate(h) for h in held])
                held, size = [[np.empty(0, np.uint64)] for _ in places], 0
        yield _sorted_run([np.concatenate(h) for h in held])

    return count


def _long_phrases(ids: np.ndarray, pairs: np.ndarray, triples: np.ndarray, most: int) -> Iterator[tuple[tuple, int]]:
    """The different phrases of 4 to `most` words whose parts of up to three words are all frequent, with their number."""
    hashes, run = _triples(ids, pairs)
    run &= _is_set(triples, hashes)
    frequent = run
    for size in range(4, most + 1):
        hashes, run = _joined(hashes[:-1], ids[size - 1 :]), run[:-1] & frequent[size - 3 :]
        starts = np.flatnonzero(run)
        _, first, n = np.unique(hashes[starts], return_index=True, return_counts=True)
        starts = starts[first]
        yield from zip(zip(*(ids[starts + i].tolist() for i in range(size)), strict=True), n.tolist(), strict=True)


def _long_counter(words: np.ndarray, pairs: np.ndarray, triples: np.ndarray, most: int, held: int):
    """A function that counts phrases of four words and more in a trie of hash tables."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()

        def runs(keep: int) -> Iterator[pa.RecordBatch]:
            spilled = trie.spilled(keep)
            while rows := list(islice(spilled, 50_000)):
                ids = pa.array([array("Q", phrase).tobytes() for phrase, _ in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, pa.array([n for _, n in rows], pa.int64())], ["ids", "n"])

        for ids in _Reader(words).blocks(batches):
            for phrase, n in _long_phrases(ids, pairs, triples, most):
                trie.add(phrase, n)
                if trie.size > held:
                    yield from runs(held // 2)
        yield from runs(0)

    return count


def _spelt(counts: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases' languages and texts in place of the ids of their words."""
    parts = counts.select("ids", "n", F.explode(F.expr("sequence(1, length(ids), 8)")).alias("place"))
    named = parts.withColumn("id", F.expr("substring(ids, place, 8)")).join(words.withColumnRenamed("ids", "id"), "id")
    text = F.array_join(F.array_sort(F.collect_list(F.struct("place", "phrase")))["phrase"], " ")
    return named.groupBy("ids", "n").agg(F.first("lang").alias("lang"), text.alias("phrase")).select("lang", "phrase", "n")


def phrase_counts(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT, held: int = HELD_PHRASES,
) -> tuple[DataFrame, DataFrame]:
    """Words and phrases that occur `min_count` times or more, and each language's number of words.

    Returns (lang, phrase, n) and (lang, words). See `collocations` for what counts as a phrase.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))

    enough = F.col("n") >= min_count
    words = stored(
        texts.mapInArrow(_count_words, COUNTED).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    words = words.where(enough)
    known = words.select(F.arrow_udf(_word_ids, BinaryType())("lang", "phrase").alias("ids"), "lang", "phrase")
    word_bits = _bitmap(known)

    def frequent(counter, name: str) -> DataFrame:
        counts = texts.mapInArrow(counter, COUNTED_IDS).groupBy("ids").agg(F.sum("n").alias("n"))
        return stored(counts.where(enough), name)

    pairs = frequent(_short_counter(word_bits), "pairs")
    pair_bits = _bitmap(pairs)
    triples = frequent(_short_counter(word_bits, pair_bits), "triples")
    longer = frequent(_long_counter(word_bits, pair_bits, _bitmap(triples), max_words, held), "longer")
    phrases = pairs.unionByName(triples).unionByName(longer).where(F.length("ids") <= 8 * max_words)
    return words.unionByName(_spelt(phrases, known)), totals


#: floor(1000 * n * words / (l * r)) without rounding, for counts up to 10^15
SCORE = (
    "(cast(1000 * n as decimal(19,0)) * cast(words as decimal(18,0)))"
    " div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))"
)


def _cuts(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase's lowest-scoring cut (the first of equal ones): lang, phrase, n, l, r, words, score."""
    size = F.size(F.split("phrase", " "))
    cut = counts.where(F.contains("phrase", F.lit(" "))).select(
        "lang", "phrase", "n", size.alias("size"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cut.select(
        "lang", "phrase", "n", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    known = lambda part, n: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
    scored = (
        parts.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"])
        .join(F.broadcast(totals), "lang").withColumn("score", F.expr(SCORE))
    )
    lowest = scored.groupBy("lang", "phrase", "n", "words").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "n", "words", "cut.score", "cut.l", "cut.r")


def _inside_longer(counts: DataFrame) -> DataFrame:
    """Phrases that never occur outside one longer phrase: lang, phrase, n.

    Such a phrase is as frequent as the longer one, and so is every phrase
    between the two; it is enough to look at phrases one word longer.
    """
    parts = F.array(F.expr("substring(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)"),
                    F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"))
    return counts.select("lang", F.explode(parts).alias("phrase"), "n").where(F.contains("phrase", F.lit(" ")))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT, top: int = TOP, held: int = HELD_PHRASES,
) -> DataFrame:
    """Each language's `top` phrases whose parts meet far more often than by chance.

    A phrase has 2 to `max_words` words of one piece of text between the marks
    .,;:!? and line breaks, and occurs `min_count` times or more. Its score is
    1000 times the ratio of its count to that expected from its two parts, for
    the cut that explains it best. Phrases that only occur inside one longer
    phrase are left out. A-Z is lower-cased; words are separated by blanks and
    tabs. NULL languages count as `und`, NULL and empty texts have no words,
    and repeated rows count each time. Returns lang, rank, phrase, n (its
    count), l and r (those of its parts), words (in the language) and score.
    """
    counts, totals = phrase_counts(docs, text_col, lang_col, max_words, min_count, held)
    counts = stored(counts, "counts")
    kept = _cuts(counts, totals).join(_inside_longer(counts), ["lang", "phrase", "n"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "n", "l", "r", "words", "score")
