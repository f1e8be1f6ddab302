"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns words into symbols (insult, threat, target, negation, report
verb). Three small transducers read the symbols of a clause: one marks insults
in the scope of a negation, one marks those after a report verb, one finds
insults and threats aimed at somebody. Their composition labels each match
with one event, and a document's score depends on its events, not on single
words. The insult lexicon and the weight of each event are learned from labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cabstar.llm.common import each_text, stored

#: Most labelled documents of either kind that the model is fitted on.
TOXIC_SAMPLE, CLEAN_SAMPLE = 3000, 12000

#: Closed word classes in English, German, French and Spanish.
WORDS = {
    "threat": "kill hurt beat stab shoot töten schlagen tuer frapper matar golpear",
    "target": "you your u he she they them du dich euch sie tu toi vous ils tú usted ustedes ellos",
    "not": "not never no isn aren nicht nie kein keine pas jamais non nunca jamás",
    "report": "said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
EVENTS = ("insult", "aimed", "threatened", "denied", "quoted")
#: What an event counts before any labels are seen, per unit of log(1 + lexicon weight).
PRIOR = np.array([2.0, 2.5, 2.0, 1.0, 1.0])
#: Log odds against chance that a lexicon term needs.
CHANCE = 18.0
#: Words after a negation that it covers.
SCOPE = 3

CLAUSE = re.compile(r"[^.!?;:\n]+")
WORD = re.compile(r"\w+")
SYMBOLS = ("word", "insult", "threat", "target", "not", "report", "denied", "quoted")


class Transducer(NamedTuple):
    """moves: (state, symbol) to (next state, written symbol); others are copied."""

    start: object
    moves: dict

    def step(self, state: object, symbol: str) -> tuple:
        return self.moves.get((state, symbol)) or self.moves.get((state, None), (state,))[:1] + (symbol,)


def negation(scope: int = SCOPE) -> Transducer:
    moves = {(0, "not"): (scope, "word")}
    for left in range(1, scope + 1):
        moves |= {(left, "not"): (scope, "word"), (left, "insult"): (left - 1, "denied"), (left, None): (left - 1,)}
    return Transducer(0, moves)


def reported_speech() -> Transducer:
    return Transducer("own", {("own", "report"): ("other", "word"), ("other", "insult"): ("other", "quoted")})


def aim() -> Transducer:
    """An insult or a threat and a target in one clause, in either order."""
    return Transducer("none", {
        ("none", "target"): ("target", "word"), ("none", "insult"): ("insult", "insult"), ("none", "threat"): ("threat", "word"),
        ("target", "insult"): ("target", "aimed"), ("target", "threat"): ("target", "threatened"), ("target", "target"): ("target", "word"),
        ("insult", "target"): ("target", "aimed"), ("insult", "threat"): ("threat", "word"),
        ("threat", "target"): ("target", "threatened"), ("threat", "insult"): ("insult", "insult"), ("threat", "threat"): ("threat", "word"),
    })


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that passes what `first` writes to `second`."""
    start = (first.start, second.start)
    moves, todo, seen = {}, [start], {start}
    while todo:
        a, b = state = todo.pop()
        for symbol in SYMBOLS:
            a2, middle = first.step(a, symbol)
            b2, out = second.step(b, middle)
            moves[state, symbol] = ((a2, b2), out)
            if (a2, b2) not in seen:
                seen.add((a2, b2))
                todo.append((a2, b2))
    return Transducer(start, moves)


GRAMMAR = compose(compose(negation(), reported_speech()), aim())


class Lexicon(NamedTuple):
    """insults: weight by word, or by stem where the key ends in `*`."""

    insults: dict[str, float]

    def pattern(self) -> re.Pattern:
        terms = [re.escape(t[:-1]) if t[-1] == "*" else re.escape(t) + r"\b" for t in self.insults]
        terms += [re.escape(t) + r"\b" for t in WORDS["threat"].split()]
        return re.compile(r"\b(?:" + "|".join(terms) + ")")

    def symbol(self, word: str) -> tuple[str, float]:
        if word in self.insults:
            return "insult", self.insults[word]
        for length in STEMS:
            if (weight := self.insults.get(word[:length] + "*")) is not None:
                return "insult", weight
        return CLOSED.get(word, "word"), 1.0


#: Letters of a stem, longest first.
STEMS = (8, 7, 6, 5, 4)
CLOSED = {word: kind for kind, words in WORDS.items() for word in words.split()}


def events(text: str, lexicon: Lexicon, pattern: re.Pattern) -> np.ndarray:
    """log(1 + total lexicon weight) of each kind of event in the text's clauses."""
    totals, text = dict.fromkeys(EVENTS, 0.0), text.lower()
    if pattern.search(text):
        for clause in CLAUSE.findall(text):
            if not pattern.search(clause):
                continue
            state, last = GRAMMAR.start, 1.0
            for word in WORD.findall(clause):
                symbol, weight = lexicon.symbol(word)
                last = weight if symbol == "insult" else last
                state, event = GRAMMAR.moves[state, symbol]
                if event in totals:
                    totals[event] += last
    return np.log1p(np.array([totals[e] for e in EVENTS]))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(found @ self.weights + self.bias, -30, 30))))


def _terms(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}


def learn_lexicon(sample: DataFrame, toxic: int, clean: int) -> Lexicon:
    """Words and stems that mark toxic documents, from a sample (text, toxic).

    A term counts once for each different pair of neighbours, so the words of
    one text copied many times are no evidence. It must be too frequent in
    toxic documents for chance. A stem stands for its words, but for those
    that are clearly stronger signs than the stem.
    """
    if not toxic or not clean:
        return Lexicon({})
    share = toxic / (toxic + clean)
    needed = max(5, math.ceil(CHANCE / -math.log(share)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tally = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column("text"), batch.column("toxic"), strict=True):
                tally[label.as_py()].update(_terms(text.as_py() or ""))
            terms = list(tally[0] | tally[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([tally[k][t] for t in terms], pa.int64()) for k in (1, 0))],
                ["term", "bad", "good"],
            )

    rare = F.col("good") * toxic <= F.col("bad") * clean * 0.15
    counts = (
        sample.mapInArrow(count, "term string, bad bigint, good bigint").groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where((F.col("bad") >= needed) & rare)
    )
    found = {r.term: (r.bad, r.good) for r in counts.collect()}

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for text in batch.column("text"):
                words = ["", *WORD.findall((text.as_py() or "").lower()), ""]
                for before, word, after in zip(words, words[1:], words[2:], strict=False):
                    for term in (word, *(word[:n] + "*" for n in STEMS if len(word) >= n)):
                        if term in found:
                            seen.add((term, xxhash.xxh3_64_intdigest(f"{before} {after}") >> 1))
            terms, around = zip(*seen, strict=True) if seen else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(around, pa.int64())], ["term", "around"])

    def beyond_chance(term: str, around: int) -> bool:
        bad, good = found[term]
        part = around / (around + good)
        odds = around * math.log(part / share) + (good * math.log((1 - part) / (1 - share)) if good else 0)
        return part > share and odds >= CHANCE and around >= 0.3 * bad

    different = {
        r.term: r.n
        for r in sample.where("toxic = 1").mapInArrow(contexts, "term string, around bigint").distinct()
        .groupBy("term").agg(F.count("*").alias("n")).collect()
        if beyond_chance(r.term, r.n)
    }
    longest: dict[str, int] = Counter()
    for word, n in different.items():
        for stem in (word[:k] + "*" for k in STEMS if word[-1] != "*"):
            longest[stem] = max(longest[stem], n)
    chosen: dict[str, float] = {}
    for term in sorted(different, key=lambda t: (t[-1] != "*", len(t), t)):
        bad, good = found[term]
        weight = math.log((bad + 0.5) / (toxic + 1) * (clean + 1) / (good + 0.5))
        above = max((chosen.get(term.rstrip("*")[:n] + "*", 0.0) for n in STEMS), default=0.0)
        alone = term[-1] == "*" and different[term] < 1.5 * longest[term]  # one word makes up the stem
        if not alone and (not above or weight > above + 1):
            chosen[term] = weight
    return Lexicon(chosen)


def _fit(found: np.ndarray, labels: np.ndarray, share: float) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, pulled towards PRIOR; `share`: toxic share of all labels."""
    inputs = np.hstack([found, np.ones((len(found), 1))])
    middle = np.append(PRIOR, math.log(share / (1 - share)) if 0 < share < 1 else -3.0)
    weight = np.where(labels == 1, share / max(labels.mean(), 1e-9), (1 - share) / max(1 - labels.mean(), 1e-9))
    beta, pull = middle.copy(), np.diag([1.0] * len(PRIOR) + [0.1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        slope = inputs.T @ (weight * (guess - labels)) + pull @ (beta - middle)
        curve = (inputs * (weight * guess * (1 - guess))[:, None]).T @ inputs + pull
        step = np.linalg.solve(curve, slope)
        beta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return np.maximum(beta[:-1], 0.0), float(beta[-1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit the lexicon and the event weights on a bounded sample of labelled documents.

    labels: (id_col, toxic 0/1). At most TOXIC_SAMPLE and CLEAN_SAMPLE labels
    of either kind are drawn by a hash of the id. Without labels of both kinds
    the lexicon is empty and only threats raise a score.
    """
    known = labels.where(f"`{id_col}` is not null and toxic in (0, 1)").select(F.col(id_col).alias("_id"), "toxic").distinct()
    totals = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    drawn = known.where("toxic = 1").orderBy(F.xxhash64("_id"), "_id").limit(TOXIC_SAMPLE).unionByName(
        known.where("toxic = 0").orderBy(F.xxhash64("_id"), "_id").limit(CLEAN_SAMPLE)
    )
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text"))
    sample = stored(
        texts.join(F.broadcast(drawn), F.col("_doc") == F.col("_id")).select("text", F.col("toxic").cast("int")), "labelled"
    )
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    lexicon = learn_lexicon(sample, toxic, clean)
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    if not toxic or not clean:
        return ToxicityModel(lexicon, PRIOR, -3.0)
    rows = sample.select("toxic", _events(lexicon)(F.col("text")).alias("found")).collect()
    weights, bias = _fit(np.array([r.found for r in rows]), np.array([r.toxic for r in rows]), share)
    return ToxicityModel(lexicon, weights, bias)


def _events(lexicon: Lexicon):
    pattern = lexicon.pattern()
    return each_text(lambda text: events(text.decode(), lexicon, pattern).tolist(), ArrayType(DoubleType()))


def with_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability, from 0 to 1, that a document is toxic.

    Only the text is read. NULL, empty and blank texts get the score of a
    document without any match. All other columns stay as they are.
    """
    pattern = model.lexicon.pattern()
    score = each_text(lambda text: model.score(events(text.decode(), model.lexicon, pattern)), DoubleType())
    return docs.withColumn(score_col, score(F.col(text_col)))
