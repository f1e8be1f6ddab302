"""Spelling variants on small word lists built here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cabstar.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_forms(n, common=5):
    out = {}
    for word in n:
        near = [w for w in n if one_edit(word, w)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        form = best if best and n[best] >= common * n[word] else None
        out[word] = [n[word], len(near), form, n.get(form)]
    for word in n:
        root = word
        while out[root][2]:
            root = out[root][2]
        out[word] = (*out[word][:4], root)
    return out


@pytest.mark.parametrize("letters", ["ab", "aéß", "abcdefgh"])
def test_forms_equal_brute_force(spark, letters):
    dice = random.Random(letters)
    words = {"".join(dice.choices(letters, k=dice.randint(6, 11))) for _ in range(150)}
    for word in list(words)[:80]:
        place = dice.randrange(len(word))
        words.add(word[:place] + dice.choice(letters) + word[place + dice.randint(0, 1):])
    n = {w: 5 ** dice.randint(1, 5) for w in words if len(w) >= 6}
    found = spelling.spelling_forms(spark.createDataFrame(list(n.items()), "word string, n bigint")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == slow_forms(n)
    assert len(found) == len(n)


def slow_words(texts):
    runs = (re.sub("[A-Z]+", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return {w: c for w, c in Counter(runs).items() if len(w) >= 6 and c >= 5}


def test_words_equal_brute_force(spark):
    dice = random.Random(2)
    vocabulary = ["Abcdefg", "ÀBCDEFÿ", "straße×", "abcdefg", "short", "exactly", "日本exactly", "don't", "naïvely", "ÜnderĀscore"]
    texts = [" ".join(dice.choices(vocabulary, k=30)) for _ in range(20)] + [None, ""] + ["exactly"] * 3
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {r.word: r.n for r in spelling.count_words(rows).collect()} == slow_words(texts)


def test_no_rows_and_invalid_bytes(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(none).collect() == []
    broken = spark.sql("select cast(X'616263646566ff676869' as string) as text from range(5)")
    found = spelling.spelling_variants(broken).collect()
    assert [(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found] == [("abcdef", 5, 0, None, None, "abcdef")]
