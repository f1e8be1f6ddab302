"""Template lines on corpora built here."""

from __future__ import annotations

import random

import pytest

from cabstar.llm import templates


@pytest.mark.parametrize("count", [60, 2000])
def test_templates_with_two_fields_go_at_every_size(spark, count):
    """The names are invented."""
    rng = random.Random(count)
    name = lambda kind: f"{kind}{''.join(rng.choices('abcdefgh', k=1))}{rng.choice('klmnopq')}"
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=6))
    own = [" ".join(word() for _ in range(10)) for _ in range(count)]
    rows = [(i, f"{own[i]}\nArticle written by {name('F')} {name('L')} for the daily news desk") for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.kept_text for r in templates.without_templates(docs).collect()} == dict(enumerate(own))


def test_short_lines_and_lines_of_fields_go(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=7))
    own = [f"{word()}\n\n{word()} {word()}" for _ in range(12)]
    rows = [(i, f"{own[i]}\nShare\nRead more\nPage {i}\n{i}\n2024-01-{i + 10} 12:{i + 10} {i} {i}") for i in range(12)]
    rows += [(20, "only here\nRare\n"), (21, None), (22, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in templates.without_templates(docs).collect()}
    assert got == {i: (8, 5, text) for i, text in enumerate(own)} | {20: (3, 0, rows[12][1]), 21: (0, 0, ""), 22: (0, 0, "")}
