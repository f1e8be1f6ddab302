"""Near-copy groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash

from cabstar.llm import simhash
from cabstar.llm.components import connected_components
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("print", StringType())])


def slow_fingerprint(text: str) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).translate(
        {i: " " for i in range(9, 14)}).split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(items: dict) -> dict:
    root = {i: i for i in items}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(items), 2):
        if (items[a] ^ items[b]).bit_count() <= 3:
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: top(i) for i in items}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=4)) for _ in range(80)]
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(40)]
    for base in texts[:12]:
        words = base.split()
        for _ in range(5):
            edited = list(words)
            edited[rng.randrange(60)] = "CHANGED"
            texts.append("\t".join(edited))
    texts += ["", " \n ", "One two", "one TWO", "é É", texts[0], texts[0]]
    rows = [(i + 10, t, "clash") for i, t in enumerate(texts)] + [(5, None, None)]
    got = {r.doc_id: r for r in simhash.near_copies(spark.createDataFrame(rows, DOCS)).collect()}
    want = {i: slow_fingerprint(t or "") for i, t, _ in rows}
    assert {i: r.print % (1 << 64) for i, r in got.items()} == want
    groups = slow_groups(want)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert {i for i, r in got.items() if r.kept} == set(groups.values())


def test_masks_leave_out_any_three_bits():
    masks = simhash.covering_masks(list(range(64)), 3)
    assert len(masks) == 15
    rng = random.Random(1)
    for _ in range(3000):
        flips = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not mask & flips for mask in masks)


def test_crowded_tables_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SMALL_TABLE", 4)
    rng = random.Random(2)
    prints = {0}
    for _ in range(60):
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    prints |= {rng.getrandbits(63) for _ in range(40)}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print bigint"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == slow_groups({p: p for p in prints})


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(3, text, "x"), (3, text, "x"), (2, text, "y"), (None, text, None), (None, "other words entirely here", None), (7, None, None), (8, "", None)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "print"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(2, text, "y"), (None, "other words entirely here", None), (7, None, None)], key=str)
    assert simhash.one_of_each(spark.createDataFrame([], DOCS)).count() == 0


def test_long_chain_is_one_component(spark):
    order = np.random.default_rng(3).permutation(300).tolist()
    chain = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a bigint, b bigint")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(300)}
