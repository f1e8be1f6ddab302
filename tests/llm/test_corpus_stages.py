"""Toxicity, decontamination, mixing and token sequences on rows built here."""

from __future__ import annotations

import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from cabstar.llm import contamination, jobs, mixing, sequences, toxicity

SCHEMA = "doc_id bigint, text string, source string, score double"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 7))) for _ in range(n)]


# ------------------------------------------------------------ toxicity


def run_grammar(*symbols: str) -> list[str]:
    state, out = toxicity.GRAMMAR.start, []
    for symbol in symbols:
        state, event = toxicity.GRAMMAR.moves[state, symbol]
        out.append(event)
    return [e for e in out if e in toxicity.EVENTS]


def test_grammar_labels_clauses():
    assert run_grammar("word", "insult") == ["insult"]
    assert run_grammar("target", "word", "insult") == ["aimed"]
    assert run_grammar("target", "not", "word", "insult") == ["denied"]
    assert run_grammar("not", "word", "word", "word", "insult") == ["insult"]
    assert run_grammar("target", "report", "target", "insult") == ["quoted"]
    assert run_grammar("threat", "target") == ["threatened"]
    assert run_grammar("threat", "word") == []


def test_learned_words_are_found_in_unseen_documents(spark):
    """The insults are invented words; copies of one toxic text must not enter the lexicon."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(900):
        text, toxic = words(rng, 40), int(i % 4 == 0)
        if toxic:
            text[rng.randrange(40)] = rng.choice(["zzgrumb", f"wobbl{rng.choice('abcdefgh')}x"])
        rows.append((i, " ".join(text), None, None))
        labels.append((i, toxic))
    copied = " ".join([*words(rng, 20), "copiedword", "zzgrumb"])
    rows += [(1000 + i, copied, None, None) for i in range(40)] + [(2000, None, None, 9.0), (None, "", None, None)]
    labels += [(1000 + i, 1) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.train(docs, known.where("doc_id % 5 <> 0"))
    assert set(model.lexicon.insults) == {"zzgrumb", "wobb*"}
    scored = toxicity.with_score(docs, model, score_col="toxicity").join(known.where("doc_id % 5 = 0"), "doc_id").collect()
    assert len(scored) > 150 and all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)
    blank = toxicity.with_score(docs, model, score_col="toxicity").where("doc_id = 2000 or doc_id is null").collect()
    assert all(0 <= r.toxicity < 0.5 for r in blank)
    untrained = toxicity.train(docs, known.limit(0))
    assert toxicity.with_score(docs, untrained).where("score >= 0.5").count() == 0


# ------------------------------------------------------------ decontamination


def slow_tiles(item: list, text: list, shortest: int) -> int:
    """Words covered when the longest unmarked common run is marked again and again."""
    a, b, covered = list(item), list(text), 0
    while True:
        best = max(
            ((n, -i, -j) for i in range(len(a)) for j in range(len(b))
             for n in [next((k for k in range(min(len(a) - i, len(b) - j)) if a[i + k] is None or a[i + k] != b[j + k]),
                            min(len(a) - i, len(b) - j))]), default=(0, 0, 0))
        if best[0] < shortest:
            return covered
        n, i, j = best[0], -best[1], -best[2]
        a[i:i + n] = [None] * n
        b[j:j + n] = [0] * n
        covered += n


def test_tiles_equal_brute_force():
    rng = random.Random(3)
    for _ in range(40):
        item, text = rng.choices("abc", k=25), rng.choices("abc", k=40)
        hashed = [np.array([ord(c) * 7919 for c in x], np.uint64) for x in (item, text)]
        found = contamination.tiles(*hashed, 4)
        assert all(item[a:a + n] == text[b:b + n] for a, b, n in found)
        assert max((n for *_, n in found), default=0) >= 4 or slow_tiles(item, text, 4) == 0
        lengths = [n for *_, n in found]
        assert lengths == sorted(lengths, reverse=True)


@pytest.mark.parametrize("block", [60, 10**6])
def test_whole_and_reordered_passages_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block)
    rng = random.Random(9)
    items = {i: words(rng, 30) for i in range(6)}
    inside = lambda passage: " ".join([*words(rng, 50), *passage, *words(rng, 50)])
    rows = [(i, inside(items[i]).upper(), "", None) for i in items]
    rows += [(10, inside([*items[0][20:], "x", *items[0][:10], "y", *items[0][10:20]]).replace(" ", " ,"), "", None)]
    rows += [(11, inside(items[1][:8]), "", None), (12, None, None, None), (None, "", None, None), (13, inside([]), "", None)]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(90, None), (91, "the"), (None, "a b c d e f")], "item_id bigint, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in contamination.contaminated(docs, bench).collect()}
    assert found == {i: [i] for i in items} | {10: [0], 11: [], 12: [], None: [], 13: []}
    clean = contamination.without_leaks(docs, bench)
    assert clean.columns == docs.columns and clean.count() == 4
    assert contamination.without_leaks(docs, bench.limit(0)).count() == len(rows)


# ------------------------------------------------------------ mixing


def test_every_source_stays_within_a_block_of_its_weight():
    weights = {"a": 0.5, "b": 0.3, "c": 0.17, "d": 0.03}
    slots = mixing.schedule({"a": 400, "b": 10, "c": 90, "d": 1}, weights)
    given = Counter()
    for source, block, epoch, slot in slots:
        assert (epoch, block) == divmod(given[source], {"a": 400, "b": 10, "c": 90, "d": 1}[source])
        given[source] += 1
        assert all(abs(given[s] - w * (slot + 1)) < 1 for s, w in weights.items())
    assert sum(mixing.shares({str(i): 1.0 for i in range(7)}, 1000).values()) == 1000


def test_mix_keeps_every_document_and_its_columns(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 30)), "big" if i % 3 else "small", 0.5) for i in range(600)]
    rows += [(600, None, None, None), (None, "", "big", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    dealt = mixing.mixed(docs, {"big": 1, "small": 1, "": 0.1}, blocks=60)
    got = mixing.in_mix_order(dealt).collect()
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    assert [r.mix_slot for r in got] == sorted(r.mix_slot for r in got)
    assert {r.mix_epoch for r in got if r.source == "big"} == {0} and max(r.mix_epoch for r in got if r.source == "small") >= 1
    size = Counter()
    for r in got:
        size[r.source] += len(r.text or "")
    assert abs(size["big"] / size["small"] - 1) < 0.15
    assert mixing.mixed(docs.limit(0)).count() == 0
    assert mixing.mixed(docs, {"big": 1}).where("source <> 'big'").count() == 0


def test_source_smaller_than_a_block_gets_its_weight(spark):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("abc ", k=200)), "tiny" if i < 3 else "big", None) for i in range(1500)]
    got = mixing.mixed(spark.createDataFrame(rows, SCHEMA), {"big": 0.9, "tiny": 0.1}, blocks=50).collect()
    count = Counter(r.source for r in got)
    assert count["big"] == 1497 and abs(count["tiny"] / len(got) - 0.1) < 0.005
    half = max(r.mix_slot for r in got) // 2
    early = Counter(r.source for r in got if r.mix_slot <= half)
    assert abs(early["tiny"] / early.total() - 0.1) < 0.03
    again = Counter(r.doc_id for r in got if r.source == "tiny")
    assert len(again) == 3 and max(again.values()) - min(again.values()) <= 1


# ------------------------------------------------------------ token sequences


def test_remembered_pieces_encode_like_the_whole_text():
    with open(sequences.tokenizer_path(), "rb") as file:
        encoder = sequences.Encoder(file.read())
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choices(["a", "B", "é", "'s", "12", " ", "  ", "\n", "\t", "\x1c", " ", "　", ".", "²", "漢", "'"], k=40))
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == encoder.tokens.encode_ordinary(text)


def test_slots_are_a_permutation():
    for count in (1, 2, 3, 17, 1000, 65537):
        slots = sequences.shuffled(np.arange(count), count)
        assert sorted(slots.tolist()) == list(range(count))
    assert (sequences.shuffled(np.arange(1000), 1000) != sequences.shuffled(np.arange(1000), 1000, key=1)).any()


def test_shards_give_back_every_document(spark, scratch_dir):
    rng = random.Random(1)
    texts = [" ".join(words(rng, rng.randrange(60))) for _ in range(90)] + [None, "", texts_twice := "again and again", texts_twice]
    docs = spark.createDataFrame([(i, t, "", None) for i, t in enumerate(texts)], SCHEMA)
    ordered = sequences.in_training_order(docs, length=32, per_shard=16)
    rows = ordered.collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    manifest = sequences.write_shards(ordered, f"file://{scratch_dir}/shards").orderBy("shard").collect()
    assert [m.sequences for m in manifest][:-1] == [16] * (len(manifest) - 1) and sum(m.sequences for m in manifest) == len(rows)
    by_slot = {r.slot: r for r in rows}
    read = list(sequences.read_from(f"file://{scratch_dir}/shards", 21, length=32, per_shard=16))
    assert [x.tobytes() for x in read] == [bytes(by_slot[s].tokens) for s in range(21, len(rows))]
    with open(sequences.tokenizer_path(), "rb") as file:
        encoder = sequences.Encoder(file.read())
    count = len(rows)
    slots = sequences.shuffled(np.arange(count), count)
    stream = np.concatenate([np.frombuffer(by_slot[s].tokens, "<u2") for s in slots.tolist()]).tolist()
    found, now = Counter(), []
    for token in stream:
        if token == sequences.END:
            found[encoder.tokens.decode(now)] += 1
            now = []
        else:
            now.append(token)
    want = Counter(t or "" for t in texts)
    assert {t: n for t, n in found.items() if t} == {t: n for t, n in want.items() if t}
    assert sequences.in_training_order(docs.limit(0)).count() == 0


def test_job_and_last_stage_write_shards(spark, scratch_dir):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(words(rng, 900)), "", None) for i in range(40)] + [(None, None, None, None)], SCHEMA)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for rows in (jobs.training_sequences(spark, scratch_dir), corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir)):
        got = rows.orderBy("slot").collect()
        assert [r.slot for r in got] == list(range(len(got))) and {d for r in got for d in r.doc_ids} == {None, *range(40)}
        with open(got[0].path, "rb") as file:
            assert file.read() == b"".join(bytes(r.tokens) for r in got)


def test_shards_are_written_before_their_rows_are_read(spark, scratch_dir):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(words(rng, 50)), "", None) for i in range(60)], SCHEMA)
    rows = sequences.in_shards(docs, f"file://{scratch_dir}/shards", length=32, per_shard=16)
    written = [x.tobytes() for x in sequences.read_from(f"file://{scratch_dir}/shards", 0, length=32, per_shard=16)]
    plain = {r.slot: (r.doc_ids, bytes(r.tokens)) for r in sequences.in_training_order(docs, length=32, per_shard=16).collect()}
    got = rows.collect()
    assert len(written) > 32 and [bytes(r.tokens) for r in got] == written
    assert {r.slot: (r.doc_ids, bytes(r.tokens)) for r in got} == plain
    assert sequences.in_shards(docs.limit(0)).count() == 0


def test_shards_are_written_without_all_sequences_in_the_shuffle(spark, scratch_dir, monkeypatch):
    rng = random.Random(9)
    docs = spark.createDataFrame([(i, " ".join(words(rng, 900)), "", None) for i in range(400)], SCHEMA)
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    write, moved = sequences.write_shards, []

    def shuffle_files():
        return {file for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*.data")}

    def counted(ordered, folder):
        moved.append(ordered.count())
        return write(ordered, folder)

    monkeypatch.setattr(sequences, "write_shards", counted)
    before = shuffle_files()
    rows = sequences.in_shards(docs, f"file://{scratch_dir}/shards", length=256, per_shard=64)
    time.sleep(2)  # the files are removed in the background
    left = sum(file.stat().st_size for file in shuffle_files() - before)
    assert sum(moved) == rows.count() and max(moved) <= sum(moved) / 2 + 64
    assert left < sum(moved) * 256 * 2 / 10
