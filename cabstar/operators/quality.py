"""Reusable data checks and the graded quality report.

Each check works on any DataFrame and returns its findings as a
DataFrame. Row-level checks on one relation share a single aggregate pass
(``count_if`` per check), uniqueness needs one grouped count per key, and
reference checks join against the parent keys, broadcast after a size
check. Only the small per-check counts ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions import charge_total
from cabstar.operators.joins import broadcast_if_small, fits_broadcast

ERROR = "error"
WARN = "warn"
PASS = "pass"


def status_of(failures: Column, severity: str) -> Column:
    """'pass' when there are no failures, else the check's severity."""
    return F.when(failures > 0, F.lit(severity)).otherwise(F.lit(PASS))


# ---------------------------------------------------------------- unique
def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` found in two or more rows, with their counts.

    The grouped count is partially aggregated in every task before the
    shuffle, so a value repeated on a third of all rows is still cheap.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("column_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


# -------------------------------------------------------------- not null
def check_not_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """NULL rows per column, every column reported, in one pass over ``df``."""
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    names = F.array(*[F.lit(c) for c in cols])
    values = F.array(*[F.col(f"`{c}`") for c in cols])
    return counts.select(
        F.inline(F.arrays_zip(names.alias("column_name"), values.alias("null_rows")))
    )


# ------------------------------------------------------- accepted values
def check_accepted_values(df: DataFrame, accepted: Mapping[str, Iterable[int]]) -> DataFrame:
    """Rows per (column, value) whose non-NULL value lies outside the column's list.

    All columns are checked in one pass: each row emits a struct for every
    column it breaks, and the structs are counted with a grouped aggregate.
    """
    findings = F.array(
        *[
            F.when(
                F.col(c).isNotNull() & ~F.col(c).isin(list(vals)),
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")),
            )
            for c, vals in accepted.items()
        ]
    )
    return (
        df.select(F.explode(F.filter(findings, lambda x: x.isNotNull())).alias("f"))
        .groupBy("f.column_name", "f.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# --------------------------------------------------------- relationships
def check_relationships(child: DataFrame, key: str, columns: Iterable[str],
                        parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row.

    One row per (child key, column) with the orphan value; NULL references
    pass. The references of all columns are checked in one pass.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    keys = broadcast_if_small(keys)
    refs = child.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ]))).where(F.col("value").isNotNull())
    return refs.join(keys, refs["value"] == keys["_pk"], "left_anti")


# ------------------------------------------------------- warning checks
def negative_distance(c: str = "trip_distance") -> Column:
    return F.col(c) <= 0


def negative_duration() -> Column:
    return F.col("tpep_dropoff_datetime") <= F.col("tpep_pickup_datetime")


def non_positive_total() -> Column:
    return charge_total() <= 0


def warning_count(fact: DataFrame, rule: Column) -> DataFrame:
    """One row: rows breaking ``rule`` (NULL operands never count), and the status."""
    failures = F.count_if(rule)
    return fact.agg(failures.alias("failures")).select(
        "failures", status_of(F.col("failures"), WARN).alias("status")
    )


def check_distance(fact: DataFrame) -> DataFrame:
    """Trips with zero or negative distance, as a warning."""
    return warning_count(fact, negative_distance())


def check_duration(fact: DataFrame) -> DataFrame:
    """Trips whose drop-off is at or before pickup, as a warning."""
    return warning_count(fact, negative_duration())


def check_total(fact: DataFrame) -> DataFrame:
    """Trips whose eight charges add up to zero or less, as a warning."""
    return warning_count(fact, non_positive_total())


ANOMALY_RULES = [
    ("negative_distance", negative_distance),
    ("negative_duration", negative_duration),
    ("total_sum", non_positive_total),
]


def anomalies_by_payment(fact: DataFrame) -> DataFrame:
    """Failures of each warning rule per payment code, with the code's share of the rule."""
    flags = F.array(
        *[F.when(F.coalesce(rule(), F.lit(False)), F.lit(name)) for name, rule in ANOMALY_RULES]
    )
    counts = (
        fact.select("payment_type", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule"))
        .groupBy("rule", "payment_type")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    from pyspark.sql import Window

    share = F.col("failures") / F.sum("failures").over(Window.partitionBy("rule"))
    return counts.select("rule", F.col("payment_type").cast("int"), "failures",
                         share.alias("share")).orderBy("rule", "payment_type")


# ------------------------------------------------------- the report
@dataclass(frozen=True)
class CheckSpec:
    """One declared check of the report."""

    relation: str
    check_name: str
    column_name: str
    severity: str = ERROR
    values: tuple = ()
    parent: str | None = None
    parent_key: str | None = None


def _row_check(spec: CheckSpec, warn_rules: Mapping[str, Column]) -> Column:
    """The failure count of a row-level check as an aggregate expression."""
    c = F.col(spec.column_name)
    if spec.check_name in warn_rules:
        return F.count_if(warn_rules[spec.check_name])
    if spec.check_name == "not_null":
        return F.count_if(c.isNull())
    if spec.check_name == "accepted_values":
        return F.count_distinct(F.when(~c.isin(list(spec.values)), c))
    raise ValueError(spec.check_name)


def _stack(counts: DataFrame, labelled: list[tuple[CheckSpec, str]]) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(s.relation).alias("relation"), F.lit(s.check_name).alias("check_name"),
                 F.lit(s.column_name).alias("column_name"), F.lit(s.severity).alias("severity"),
                 F.col(col).cast("long").alias("failures"))
        for s, col in labelled
    ])
    return counts.select(F.inline(rows))


def evaluate_checks(relations: Mapping[str, DataFrame], specs: list[CheckSpec],
                    warn_rules: Mapping[str, Column] | None = None,
                    same_rows: Mapping[str, str] | None = None) -> DataFrame:
    """Evaluates declared checks and returns one graded row per check.

    ``same_rows`` names relations that show another relation's rows
    unchanged (pass-through views); their checks are computed over that
    relation's data, so a check declared on both layers costs one pass.
    Per underlying relation, every row-level check (not_null,
    accepted_values, warnings, relationships) is one aggregate pass, with
    each reference marked by a broadcast left join first; each unique
    check is one grouped count.
    """
    warn_rules = warn_rules or {}
    same_rows = same_rows or {}

    def source(rel: str) -> str:
        return same_rows.get(rel, rel)

    by_src: dict[str, list[CheckSpec]] = {}
    for s in specs:
        by_src.setdefault(source(s.relation), []).append(s)
    parts: list[DataFrame] = []
    for src, src_specs in by_src.items():
        df = relations[src]
        names: dict[tuple, str] = {}
        exprs: dict[str, Column] = {}
        labelled: list[tuple[CheckSpec, str]] = []
        joined = df
        refs: dict[tuple, str] = {}
        small_parents: dict[tuple, bool] = {}
        for s in src_specs:
            if s.check_name == "unique":
                continue
            if s.check_name == "relationships":
                ref = (s.column_name, source(s.parent), s.parent_key)
                if ref not in refs:
                    i = len(refs)
                    parent = relations[ref[1]].select(F.col(ref[2]).alias("_pk")).distinct()
                    if ref[1:] not in small_parents:
                        small_parents[ref[1:]] = fits_broadcast(parent)
                    keys = parent.select(F.col("_pk").alias(f"_pk{i}"))
                    if small_parents[ref[1:]]:
                        keys = F.broadcast(keys)
                    joined = joined.join(keys, joined[s.column_name] == F.col(f"_pk{i}"), "left")
                    refs[ref] = f"_pk{i}"
                key = ("relationships",) + ref
                expr = F.count_if(F.col(s.column_name).isNotNull() & F.col(refs[ref]).isNull())
            else:
                key = (s.check_name, s.column_name, s.values)
                expr = _row_check(s, warn_rules)
            if key not in names:
                names[key] = f"c{len(names)}"
                exprs[names[key]] = expr
            labelled.append((s, names[key]))
        if labelled:
            aggs = [e.alias(name) for name, e in exprs.items()]
            parts.append(_stack(joined.agg(*aggs), labelled))
        uniques: dict[str, list[CheckSpec]] = {}
        for s in src_specs:
            if s.check_name == "unique":
                uniques.setdefault(s.column_name, []).append(s)
        for col, col_specs in uniques.items():
            n = check_unique(df.select(col), col).agg(F.count(F.lit(1)).alias("u"))
            parts.append(_stack(n, [(s, "u") for s in col_specs]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", status_of(F.col("failures"), F.col("severity")))
