"""Repeated passages and line templates on small corpora built here."""

from __future__ import annotations

import random
from collections import Counter

from cabstar.llm import repeats, templates

SCHEMA = "doc_id bigint, text string, no string"


def slow_clean(texts: dict, window: int) -> dict:
    words = {i: (t or "").split() for i, t in texts.items()}
    seen = Counter(tuple(w[s:s + window]) for w in words.values() for s in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = {p for s in range(len(w) - window + 1) if seen[tuple(w[s:s + window])] > 1 for p in range(s, s + window)}
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


def test_removed_words_equal_brute_force(spark):
    rng = random.Random(4)
    fresh = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    common, other = fresh(50), fresh(36)
    texts = {i: fresh(rng.randrange(200)) for i in range(30)}
    for i in range(8):
        texts[100 + i] = fresh(i) + common[: 33 + 3 * i] + fresh(9)
        texts[200 + i] = fresh(20) + other[i % 3:] + common[i:] + fresh(3)
    texts[300] = ["x"] * 90
    texts[301] = fresh(40) + ["a", "b"] * 18 + fresh(5)
    texts[302] = (block := fresh(35)) + fresh(1) + block
    texts[303] = fresh(34)
    texts[304] = texts[303]
    texts[305] = fresh(70)
    texts[306] = texts[305]
    docs = {i: " ".join(t).replace(" ", rng.choice([" ", "\n", " \t "])) for i, t in texts.items()} | {400: None, 401: "", 402: " "}
    rows = spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.without_repeats(rows).collect()}
    assert got == slow_clean(docs, 35)


def test_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(60)))
    got = repeats.without_repeats(spark.createDataFrame([(1, text, ""), (1, text, ""), (None, "a b", None)], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 60, 60, ""), (1, 60, 60, ""), (None, 2, 0, "a b")]
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_template_lines_go_and_others_stay(spark):
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12))
    own = {i: [prose(), prose()] for i in range(12)}
    texts = {
        i: "\n".join([own[i][0], f"Posted on {i}-01 by {prose()[:5]} in the public news section", own[i][1], f"Page {i} of 12", "ok then"])
        for i in own
    }
    copied = prose()
    docs = [(i, t, "") for i, t in texts.items()] + [(50 + i, copied, "") for i in range(9)] + [(90, None, None), (None, "", None)]
    got = {r.doc_id: r for r in templates.without_templates(spark.createDataFrame(docs, SCHEMA)).collect()}
    for i in own:
        assert got[i].kept_text == "\n".join(own[i]) and (got[i].n_lines, got[i].n_dropped) == (5, 3)
    assert all(got[50 + i].kept_text == copied for i in range(9))
    assert (got[90].n_lines, got[90].kept_text, got[None].n_dropped) == (0, "", 0)
    assert templates.without_templates(spark.createDataFrame([], SCHEMA)).count() == 0
