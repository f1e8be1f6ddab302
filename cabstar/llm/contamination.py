"""Documents that contain benchmark passages, by greedy string tiling.

Word runs shared with a benchmark item seed the comparison. For each seeded
pair the longest common runs are marked again and again, without overlap,
until none of the shortest length is left. The tiles' share of the item is its
coverage, which stays high when the passage was cut up and reordered.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cabstar.llm.common import each_text, run_hashes, word_hashes

#: Words of the shortest tile.
TILE_WORDS = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.5
#: Characters of benchmark text that are sent to the tasks at once; larger benchmarks take several scans.
BLOCK_CHARS = 20_000_000

WORD = re.compile(r"\w+")

FOUND = ArrayType(StructType([StructField("item_id", LongType()), StructField("coverage", DoubleType())]))


def hashed_words(text: str) -> np.ndarray:
    return word_hashes([w.encode() for w in WORD.findall(text.lower())])


def _free_runs(words: np.ndarray, marked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of the runs of `length` words without a mark."""
    hashes = run_hashes(words, length)
    marks = np.concatenate([[0], np.cumsum(marked)])
    starts = np.flatnonzero(marks[length:] == marks[: len(marks) - length])
    return starts, hashes[starts]


def _longest_free(marked: np.ndarray) -> int:
    """Words in the longest stretch without a mark."""
    return int(np.diff(np.flatnonzero(np.concatenate([[True], marked, [True]]))).max()) - 1


def tiles(item: np.ndarray, text: np.ndarray, shortest: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs as (start in item, start in text, length), longest first."""
    used_item, used_text, found = np.zeros(len(item), bool), ~np.isin(text, item), []
    length = len(item)
    while (length := min(length, _longest_free(used_item), _longest_free(used_text))) >= shortest:
        places = defaultdict(list)
        for start, value in zip(*(x.tolist() for x in _free_runs(text, used_text, length)), strict=True):
            places[value].append(start)
        for a, value in zip(*(x.tolist() for x in _free_runs(item, used_item, length)), strict=True):
            for b in places.get(value, ()):
                same = (item[a : a + length] == text[b : b + length]).all()
                if same and not used_item[a : a + length].any() and not used_text[b : b + length].any():
                    used_item[a : a + length] = used_text[b : b + length] = True
                    found.append((a, b, length))
                    break
        length -= 1
    return found


class Index:
    """The seeds of some benchmark items, for lookups inside tasks."""

    def __init__(self, items: list[tuple[int, str]], shortest: int):
        self.shortest = shortest
        self.items = [(item_id, words) for item_id, text in items if len(words := hashed_words(text)) >= shortest]
        runs = [run_hashes(words, shortest) for _, words in self.items]
        owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        every = np.concatenate(runs) if runs else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.seeds, self.owner = every[order], owner[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[every >> np.uint64(44)] = True

    def _reach(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Which of `size` words the seeds at `starts` cover."""
        return np.isin(np.arange(size), starts[:, None] + np.arange(self.shortest))

    def compare(self, text: str, least: float) -> list[tuple[int, float]]:
        """The items that tiles of the text cover by at least `least`, with their coverage."""
        words = hashed_words(text)
        runs = run_hashes(words, self.shortest)
        at = np.flatnonzero(self.maybe[runs >> np.uint64(44)])
        first, last = (np.searchsorted(self.seeds, runs[at], side) for side in ("left", "right"))
        near = defaultdict(list)
        for place, a, b in zip(at[first < last].tolist(), first[first < last].tolist(), last[first < last].tolist(), strict=True):
            for owner in set(self.owner[a:b].tolist()):
                near[owner].append(place)
        found = []
        for owner, places in near.items():
            item_id, item = self.items[owner]
            seeded = np.flatnonzero(np.isin(run_hashes(item, self.shortest), runs[places]))
            if self._reach(seeded, len(item)).sum() < least * len(item):
                continue  # its seeds cannot cover enough of the item
            # tiles lie where seeds are; one other word between such stretches keeps them apart
            inside = self._reach(np.array(places), len(words))
            stretch = np.where(inside, words, np.uint64(0))[inside | np.append(False, inside[:-1])]
            covered = sum(length for _, _, length in tiles(item, stretch, self.shortest)) / len(item)
            if covered >= least:
                found.append((item_id, covered))
        return sorted(found)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shortest: int = TILE_WORDS, least: float = COVERAGE,
) -> DataFrame:
    """The documents' rows with `leaks`: an array of (item_id, coverage), empty where clean.

    benchmark: (item_id, text). Words are compared in lower case without
    punctuation. Items with fewer than `shortest` words, and NULL or empty
    texts on either side, match nothing. The benchmark is read in blocks of
    bounded size, each compared with every document.
    """
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    leaks = F.array().cast(FOUND)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(Index([tuple(r) for r in part.collect()], shortest))
        look = each_text(lambda text, shared=shared: [
            {"item_id": i, "coverage": c} for i, c in shared.value.compare(text.decode(), least)
        ], FOUND)
        leaks = F.concat(leaks, look(F.col(text_col)))
    return docs.withColumn("leaks", leaks)


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item, columns unchanged."""
    return contaminated(docs, benchmark, **options).where(F.size("leaks") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
