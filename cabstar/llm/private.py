"""Personal data in texts, from patterns and from labelers that vote.

Fixed patterns find e-mail addresses, network addresses, card and phone
numbers. Other candidates, long tokens that mix letters and digits, are voted
on by simple labelers: known key formats, a gazetteer of telling names before
the token, its surroundings, and its make-up. Expectation-maximisation
estimates from their agreement how reliable each labeler is; the resulting
probabilities train the classifier that decides about each candidate span.

Everything that touches texts is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Callable
from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cabstar.llm.common import stored

NAME = r"A-Za-z0-9._%+-"
#: Pattern and a text every document with a match contains. `\G` lets a match begin where the
#: last one ended; otherwise it can only begin at the start of a run, which keeps long runs cheap,
#: as do possessive repeats (`++`), which never go back.
PATTERNS = {
    "email": (rf"(?:(?<![{NAME}])|\G)[{NAME}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++", "@"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)", "."),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
#: Long tokens with letters and digits, the candidates for the labelers.
CANDIDATE = r"(?<![A-Za-z0-9_@.-])(?=[0-9_-]*[A-Za-z])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{12,}(?![A-Za-z0-9_@.-])"
KIND = "secret"
KINDS = [*PATTERNS, KIND]

KEY_FORMATS = r"^(?:AKIA[0-9A-Z]{8,}|gh[pousr]_[A-Za-z0-9]{20,}|sk-[A-Za-z0-9-]{16,}|[0-9a-f]{16,}|[0-9A-F]{16,})$"
GAZETTEER = r"(?i)(?:password|passwd|pwd|passwort|contraseña|secret|token|api[ _-]?key|key|auth|bearer|credential)[^A-Za-z0-9]{1,5}$"
#: Characters before a candidate that the labelers see.
CONTEXT = 24
TOTALS_BLOCK = 128


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(at % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        small = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
        return F.forall(F.split(value, r"\."), lambda part: F.when(small(part), part.cast("decimal(38,0)") <= 255).otherwise(False))
    if kind == "card":
        count = F.length(_digits(value))
        return F.when(count.between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _with(value: Column, function: Callable[[Column], Column]) -> Column:
    """function(value), with the value computed once however often the function uses it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _running_totals(numbers: Column) -> Column:
    """The sum up to each number of an array that isn't empty.

    Adding to a list copies it, so the totals are built in short blocks.
    """
    def totals(some: Column, start: Column) -> Column:
        return F.aggregate(some, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def joined(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, n: a + n))
        return _with(totals(sums, F.lit(0)), lambda starts: F.flatten(F.transform(
            blocks, lambda block, i: F.slice(totals(block, F.get(starts, i)), F.lit(2), F.size(block)))))

    firsts = F.sequence(F.lit(1), F.size(numbers), F.lit(TOTALS_BLOCK))
    return _with(F.transform(firsts, lambda first: F.slice(numbers, first, F.lit(TOTALS_BLOCK))), joined)


def _places(text: Column, pattern: str) -> Column:
    """Each match as (start, end, value, before), positions in code points, leftmost first.

    The pieces between the matches and the matches themselves alternate, so
    their lengths add up to the positions.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def placed(cut: Column) -> Column:
        lengths = F.transform(cut["values"], lambda value, i: F.length(value) + F.length(F.get(cut["gaps"], i)))
        found = _with(_with(lengths, _running_totals), lambda ends: F.transform(cut["values"], lambda value, i: F.struct(
            (F.get(ends, i) - F.length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"),
            F.right(F.get(cut["gaps"], i), F.lit(CONTEXT)).alias("before"))))
        return F.when(F.size(cut["values"]) > 0, found).otherwise(none)

    return _with(F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps")), placed)


def _spans(text: Column, kind: str) -> Column:
    pattern, needed = PATTERNS[kind]
    found = F.filter(_places(text, pattern), lambda span: _valid(kind, span["value"]))
    spans = F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.when(F.contains(text, F.lit(needed)), spans).otherwise(none) if needed else spans


def _votes(candidate: Column) -> Column:
    """Each labeler's opinion on a candidate: 1 for private, 0 for harmless."""
    value, before = candidate["value"], candidate["before"]
    digits = F.length(_digits(value)) / F.length(value)
    return F.array(*[vote.cast("int") for vote in (
        value.rlike(KEY_FORMATS),
        before.rlike(GAZETTEER),
        before.rlike("[=:]\\s*[\"']?$"),
        digits.between(0.08, 0.9) & ~value.rlike("^(?:[a-z]+[-_])+[0-9]+$|^[A-Za-z]+[0-9]{1,4}$"),
        ~value.contains("-") & ~value.contains("_"),
    )])


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with these votes is private, by expectation-maximisation.

    patterns: how many candidates have each combination of votes, at most
    2 to the number of labelers. Starts from the share of votes in favour.
    """
    belief = {votes: (1 + sum(votes)) / (2 + len(votes)) for votes in patterns}
    for _ in range(rounds):
        sure = 2 + sum(n * belief[v] for v, n in patterns.items())
        unsure = 2 + sum(n * (1 - belief[v]) for v, n in patterns.items())
        labelers = range(len(next(iter(patterns), ())))
        hit = [(1.6 + sum(n * belief[v] * v[i] for v, n in patterns.items())) / (sure + 0.2) for i in labelers]
        slip = [(0.4 + sum(n * (1 - belief[v]) * v[i] for v, n in patterns.items())) / (unsure + 0.2) for i in labelers]
        for votes in patterns:
            yes = sure * prod(h if v else 1 - h for v, h in zip(votes, hit, strict=True))
            no = unsure * prod(s if v else 1 - s for v, s in zip(votes, slip, strict=True))
            belief[votes] = yes / (yes + no)
    return belief


def _classifier(found: DataFrame) -> tuple[list[float], float]:
    """Weights of the span classifier, trained on the labelers' estimated opinion."""
    counts = found.select(F.explode("candidates").alias("c")).groupBy("c.votes").agg(F.count("*").alias("n")).collect()
    patterns = {tuple(r.votes): r.n for r in counts}
    rows = [
        (Vectors.dense(votes), label, patterns[votes] * weight)
        for votes, p in reliabilities(patterns).items() for label, weight in ((1.0, p), (0.0, 1 - p)) if weight > 1e-9
    ]
    if len({label for _, label, _ in rows}) < 2:
        return [0.0], 1.0 if rows else -1.0
    kind = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType()), StructField("weight", DoubleType())])
    model = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False).fit(
        found.sparkSession.createDataFrame(rows, kind).coalesce(1)
    )
    return [float(x) for x in model.coefficients], float(model.intercept)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of personal data in whole texts.

    Returns one row per input row: doc_id, base and spans, both arrays of
    (start, kind, end) sorted by start and kind; positions count code points
    and `end` is exclusive; kind is an index into KINDS. `base` has what the
    fixed patterns find, `spans` also the classifier's finds. NULL and empty
    texts have none; repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.array_sort(F.concat(*[_spans(text, kind) for kind in PATTERNS]))
    candidates = F.transform(_places(text, CANDIDATE), lambda c: F.struct(
        c["start"].alias("start"), F.lit(KINDS.index(KIND)).alias("kind"), c["end"].alias("end"), _votes(c).alias("votes")
    ))
    found = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .select("doc_id", base.alias("base"), candidates.alias("candidates")),
        "private",
    )
    weights, bias = _classifier(found)
    score = lambda votes: sum((votes[i] * w for i, w in enumerate(weights)), F.lit(bias))
    added = F.transform(
        F.filter("candidates", lambda c: score(c["votes"]) > 0),
        lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")),
    )
    return found.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
