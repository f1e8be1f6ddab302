"""Phrase mining on small texts built here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cabstar.llm import phrases


def slow_collocations(docs, least, top, longest=5):
    n, f = Counter(), {}
    for lang, text in docs:
        count = f.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            count.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        rows = []
        for phrase, a in count.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(b >= a and len(other) > len(phrase) and any(other[i:i + len(phrase)] == phrase for i in range(len(other)))
                   for other, b in count.items()):
                continue
            cuts = [(1000 * a * n[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("held", [600_000, 60])
def test_phrases_equal_brute_force(spark, held):
    dice = random.Random(8)
    vocabulary = "The of and it's New York city Ähre über x y a b c".split(" ")
    fixed = ["new york city", "The  quick\tbrown fox", "a b a b a b", "one, two", "x" * 3000]
    docs = []
    for i in range(120):
        text = "".join(dice.choice(vocabulary + fixed) + dice.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", ";"]) for _ in range(40))
        docs.append((dice.choice(["en", "en", "de", None, "und"]), text))
    docs += [("en", None), ("fr", ""), docs[0], docs[0]]
    rows = spark.createDataFrame([(l, t, 5) for l, t in docs], "lang string, text string, phrase int")
    found = phrases.collocations(rows, min_count=6, top=25, held=held).collect()
    assert sorted(map(tuple, found)) == slow_collocations(docs, 6, 25)


def test_no_rows_and_invalid_bytes(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    broken = spark.sql("select 'en' as lang, cast(X'61ff2062206320' as string) as text from range(3)")
    assert [(r.phrase, r.n) for r in phrases.collocations(broken, min_count=3).collect()] == [("a� b c", 3)]


def test_phrases_of_each_length_are_counted_once():
    every = np.full(phrases.BITS // 8, 255, np.uint8)
    texts = pa.record_batch({"lang": ["en"] * 3, "text": [b"a b c d e"] * 3})

    def lengths(counter):
        return sorted(len(ids) // 8 for run in counter(iter([texts])) for ids in run["ids"].to_pylist())

    assert lengths(phrases._short_counter(every)) == [2] * 4
    assert lengths(phrases._short_counter(every, every)) == [3] * 3
    assert lengths(phrases._long_counter(every, every, every, 5, 100)) == [4, 4, 5]


def test_trie_counts_when_tables_burst_and_spill():
    dice = random.Random(3)
    trie, seen, spilled = phrases.PhraseTrie(burst=4), Counter(), Counter()
    for _ in range(3000):
        phrase = tuple(dice.choices(range(6), k=dice.randint(2, 5)))
        trie.add(phrase)
        seen[phrase] += 1
        if trie.size > 200:
            for held, n in trie.spilled(100):
                spilled[held] += n
            assert trie.size <= 100
    assert any(len(start) > 1 for start in trie.tables)
    for held, n in trie.spilled(0):
        spilled[held] += n
    assert spilled == seen and trie.size == 0
