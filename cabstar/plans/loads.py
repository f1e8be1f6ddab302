"""Loading landed trip months into the star schema.

A load reads the landed rows once per pass and never moves them through
the driver: validation is one aggregate pass whose handful of counts is
checked on the driver, and the write is a second pass straight from the
files into the partitioned fact table. Zone references are checked with
broadcast joins against the (small, size-checked) zone keys.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.operators.joins import broadcast_if_small, fits_broadcast
from cabstar.operators.normalize import file_sizes, known_codes, loadable_trips, with_surrogate_key
from cabstar.plans.warehouse import QUARANTINE_COLUMNS, Warehouse, check_month
from cabstar.schemas import FACT_TRIP_COLUMNS, RAW_TRIP_COLUMNS, TRIP_COLUMNS
from cabstar.sources.code_lists import code_dimensions
from cabstar.sources.files import FILE_COL, ROW_COL


log = logging.getLogger(__name__)


class ConstraintViolation(RuntimeError):
    """A batch broke a key, reference, not-null or length rule and was not written."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        broken = ", ".join(f"{k}={v}" for k, v in counts.items() if v)
        super().__init__(f"batch rejected, nothing written: {broken}")


# ------------------------------------------------------------ dimensions
def new_keys_only(candidates: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose key is not stored, one row per new key.

    When a new key appears several times, the row that sorts first on the
    remaining columns wins, so the choice is the same on every run. The
    choice is a grouped ``min`` (partially aggregated), so a key repeated
    on many rows does not land in a single task.
    """
    cols = candidates.columns
    others = [c for c in cols if c != key]
    fresh = candidates.where(F.col(key).isNotNull()).join(
        broadcast_if_small(stored.select(key).distinct()), key, "left_anti"
    )
    if not others:
        return fresh.distinct()
    picked = fresh.groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def insert_if_absent(wh: Warehouse, table: str, candidates: DataFrame) -> int:
    """Appends candidate rows whose key the stored table lacks; returns how many.

    Nothing is written when no key is new, so a rerun leaves no empty files.
    """
    key = wh.key_of(table)
    new = new_keys_only(candidates, wh.table(table), key)
    n = new.count()
    if n:
        wh.append(table, new)
        wh.spark.catalog.refreshTable(wh.name(table))
    return n


def seed_dimensions(wh: Warehouse, zones: DataFrame) -> DataFrame:
    """Seeds the code dimensions and the zone dimension with absent keys only.

    One job counts every dimension's stored rows and new keys together;
    only dimensions that gain keys are written. Returns one row per
    dimension: rows_before, rows_inserted, rows_after.
    """
    wh.ensure_tables()
    sources = dict(code_dimensions(wh.spark))
    sources["dim_location"] = zones
    new_rows = {t: new_keys_only(c, wh.table(t), wh.key_of(t)) for t, c in sources.items()}
    counts = None
    for table in sources:
        before = wh.table(table).agg(F.count(F.lit(1)).alias("n"))
        fresh = new_rows[table].agg(F.count(F.lit(1)).alias("n"))
        c = before.select(F.lit(table).alias("t"), F.lit("before").alias("k"), "n").unionByName(
            fresh.select(F.lit(table).alias("t"), F.lit("new").alias("k"), "n"))
        counts = c if counts is None else counts.unionByName(c)
    got = {(r.t, r.k): r.n for r in counts.collect()}
    rows = []
    for table in sources:
        before, inserted = got[(table, "before")], got[(table, "new")]
        if inserted:
            wh.append(table, new_rows[table])
            wh.spark.catalog.refreshTable(wh.name(table))
        rows.append((table, before, inserted, before + inserted))
    return wh.spark.createDataFrame(
        rows, "dimension string, rows_before bigint, rows_inserted bigint, rows_after bigint"
    )


def zone_parent(stored: DataFrame, lookup: DataFrame) -> DataFrame:
    """The stored zone dimension plus the lookup's codes it lacks (without writing)."""
    return stored.unionByName(new_keys_only(lookup, stored, "location_id"))


# ------------------------------------------------------------ validation
def with_zone_flags(rows: DataFrame, zones: DataFrame, pu: str, do: str) -> DataFrame:
    """Adds ``_pu_ok`` and ``_do_ok``: the zone code is NULL or has a zone row.

    The zone keys are size-checked once and broadcast to both joins.
    """
    keys = zones.select(F.col("location_id").alias("_zk")).where(F.col("_zk").isNotNull()).distinct()
    small = fits_broadcast(keys)
    out = rows
    for col, flag in ((pu, "_pu_hit"), (do, "_do_hit")):
        side = keys.select(F.col("_zk").alias(f"{flag}_key"), F.lit(True).alias(flag))
        side = F.broadcast(side) if small else side
        out = out.join(side, out[col] == side[f"{flag}_key"], "left").drop(f"{flag}_key")
    return (
        out.withColumn("_pu_ok", F.col(pu).isNull() | F.col("_pu_hit").isNotNull())
        .withColumn("_do_ok", F.col(do).isNull() | F.col("_do_hit").isNotNull())
        .drop("_pu_hit", "_do_hit")
    )


def constraint_violations(batch: DataFrame, zones: DataFrame,
                          with_rows: bool = False) -> DataFrame:
    """Offending rows per constraint of a keyed, normalized batch (zeros included).

    One aggregate pass counts the reference, not-null and length rules;
    key uniqueness is one grouped count over trip_id.
    """
    flagged = with_zone_flags(batch, zones, "pu_location_id", "do_location_id")
    rules: list[tuple[str, Column]] = [
        ("trip_id_not_null", F.col("trip_id").isNull()),
        ("vendor_fk", F.col("vendor_id").isNotNull() & ~F.col("vendor_id").isin(0, 1, 2)),
        ("ratecode_fk", F.col("ratecode_id").isNotNull()
         & ~F.col("ratecode_id").isin(1, 2, 3, 4, 5, 6, 99)),
        ("payment_fk", F.col("payment_type").isNotNull()
         & ~F.col("payment_type").isin(0, 1, 2, 3, 4, 5, 6)),
        ("pu_location_fk", ~F.col("_pu_ok")),
        ("do_location_fk", ~F.col("_do_ok")),
        ("flag_length", F.length("store_and_fwd_flag") > 1),
    ]
    if with_rows:
        rules.append(("rows", F.lit(True)))
    counts = flagged.agg(*[F.count_if(c).alias(n) for n, c in rules])
    dup = (
        batch.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("trip_id_unique"))
    )
    stacked = F.array(*[
        F.struct(F.lit(n).alias("constraint_name"), F.col(n).cast("long").alias("violations"))
        for n, _ in rules
    ])
    dup_row = dup.select(F.lit("trip_id_unique").alias("constraint_name"),
                         F.col("trip_id_unique").cast("long").alias("violations"))
    return dup_row.unionByName(counts.select(F.inline(stacked)))


def enforce_constraints(batch: DataFrame, zones: DataFrame) -> dict[str, int]:
    """Raises :class:`ConstraintViolation` if any rule is broken; returns the counts.

    The returned counts also hold ``rows``, the batch size, counted in the
    same pass.
    """
    checked = constraint_violations(batch, zones, with_rows=True)
    counts = {r["constraint_name"]: r["violations"] for r in checked.collect()}
    rows = counts.pop("rows")
    if any(counts.values()):
        raise ConstraintViolation(counts)
    counts["rows"] = rows
    return counts


# ------------------------------------------------------------ quarantine
def quarantine_reason(zones: DataFrame, raw: DataFrame) -> DataFrame:
    """Adds ``reason``: the first broken rule of a raw row, NULL when it loads.

    Order: 'unknown_code', 'unknown_zone', 'flag_too_long'.
    """
    flagged = with_zone_flags(raw, zones, "PULocationID", "DOLocationID")
    reason = (
        F.when(~known_codes(), F.lit("unknown_code"))
        .when(~(F.col("_pu_ok") & F.col("_do_ok")), F.lit("unknown_zone"))
        .when(F.coalesce(F.length("store_and_fwd_flag") > 1, F.lit(False)), F.lit("flag_too_long"))
    )
    return flagged.withColumn("reason", reason).drop("_pu_ok", "_do_ok")


def keyed_facts(rows: DataFrame, month: str | Column, base: int,
                files: DataFrame | None = None) -> DataFrame:
    """Normalized, typed and keyed fact rows from raw rows carrying provenance.

    ``files`` may hold the landed files' provenance columns when ``rows`` is
    a filtered part of them.
    """
    month_col = month if isinstance(month, Column) else F.lit(month)
    carried = [c for c in ("source_month",) if c in rows.columns]
    shaped = loadable_trips(rows, keep=[FILE_COL, ROW_COL, *carried])
    keyed = with_surrogate_key(shaped, base, files=files)
    return keyed.withColumn("source_month", month_col).select(*FACT_TRIP_COLUMNS)


def keys_for(wh: Warehouse, raw: DataFrame) -> int:
    """The first of enough unused trip_ids for every landed row."""
    return wh.reserve_trip_ids(file_sizes(raw).agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0])


def load_month(wh: Warehouse, raw_month: DataFrame, month: str,
               zones: DataFrame) -> DataFrame:
    """Strict load of one landed month: validate everything, then append.

    ``raw_month`` holds the month's raw rows with provenance; ``zones`` is
    the zone lookup (named by position). Dimensions are seeded first. Any
    unknown zone or over-long flag among the loadable rows raises
    :class:`ConstraintViolation` and writes nothing. Returns the appended
    rows read back.
    """
    seed_dimensions(wh, zones)
    base = keys_for(wh, raw_month)
    _append_checked(wh, month_batch(raw_month, month, base), month)
    stored = wh.table("fact_trip")
    return stored.where((F.col("source_month") == month) & (F.col("trip_id") >= base))


def month_batch(raw_month: DataFrame, month: str, base: int) -> DataFrame:
    """One landed month's loadable rows, typed and keyed from ``base`` on."""
    return keyed_facts(raw_month, check_month(month), base, files=raw_month.select(FILE_COL, ROW_COL))


def try_load_month(wh: Warehouse, raw_month: DataFrame, month: str, zones: DataFrame) -> DataFrame:
    """A strict load that reports its batch whether or not it was accepted.

    Returns every loadable row with ``violation`` ('unknown_zone',
    'flag_too_long' or NULL) and ``appended``: true on all rows when the load
    went through, false on all when it was refused and nothing was written.
    """
    seed_dimensions(wh, zones)
    batch = month_batch(raw_month, month, keys_for(wh, raw_month))
    try:
        _append_checked(wh, batch, month)
        appended = True
    except ConstraintViolation as refused:
        log.warning("month %s: %s", month, refused)
        appended = False
    flagged = with_zone_flags(batch, wh.table("dim_location"), "pu_location_id", "do_location_id")
    violation = F.when(~(F.col("_pu_ok") & F.col("_do_ok")), "unknown_zone").when(
        F.length("store_and_fwd_flag") > 1, "flag_too_long")
    return flagged.select(*FACT_TRIP_COLUMNS, violation.alias("violation"), F.lit(appended).alias("appended"))


def _append_checked(wh: Warehouse, batch: DataFrame, month: str) -> None:
    """Appends a batch that breaks no constraint; otherwise raises and writes nothing."""
    counts = enforce_constraints(batch, wh.table("dim_location"))
    log.info("month %s: %d loadable rows passed validation", month, counts["rows"])
    wh.append("fact_trip", batch, [month])
    log.info("month %s: %d rows appended to %s", month, counts["rows"], wh.name("fact_trip"))
    wh.spark.catalog.refreshTable(wh.name("fact_trip"))


def count_loadable(raw: DataFrame) -> DataFrame:
    """Raw and loadable rows per landed file, in one pass."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(known_codes()).alias("loadable_rows"),
    ).orderBy("source_file")


def load_rows(wh: Warehouse, raw: DataFrame, month: str, replace: bool) -> None:
    """Classifies one month's landed rows and writes quarantine and fact rows.

    The dimensions must already be seeded. The month's quarantine
    partition is always replaced, so a rerun never doubles it; fact rows
    are appended, or replace the month when ``replace``. Both writes are
    idempotent when ``replace`` is set, which is what makes a replayed
    stream batch harmless.
    """
    check_month(month)
    wh.ensure_quarantine()
    base = keys_for(wh, raw)
    classified = quarantine_reason(wh.table("dim_location"), raw)
    bad = classified.where(F.col("reason").isNotNull())
    good = classified.where(F.col("reason").isNull()).drop("reason")
    wh.replace_month("quarantine", month, bad.select(*RAW_TRIP_COLUMNS, "reason"))
    facts = keyed_facts(good, month, base, files=raw.select(FILE_COL, ROW_COL))
    if replace:
        wh.replace_month("fact_trip", month, facts)
    else:
        wh.append("fact_trip", facts, [month])
    for t in ("fact_trip", "quarantine"):
        wh.spark.catalog.refreshTable(wh.name(t))


def load_with_quarantine(wh: Warehouse, raw: DataFrame, month: str, zones: DataFrame,
                         replace: bool) -> DataFrame:
    """Seeds the dimensions, then loads one month diverting broken rows to quarantine.

    ``raw`` holds the month's landed rows with provenance. Returns the
    month's quarantined rows read back, raw columns plus the reason.
    """
    seed_dimensions(wh, zones)
    load_rows(wh, raw, month, replace)
    q = wh.table("quarantine").where(F.col("source_month") == month)
    return q.select(*[c for c in QUARANTINE_COLUMNS if c != "source_month"])


def append_facts(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Appends every landed file's loadable rows under its own month; no dedup.

    ``raw`` carries ``source_month`` and provenance. Returns fact_trip read back.
    """
    base = keys_for(wh, raw)
    facts = keyed_facts(raw, F.col("source_month"), base, files=raw.select(FILE_COL, ROW_COL))
    months = [r[0] for r in raw.select("source_month").distinct().collect() if r[0]]
    wh.append("fact_trip", facts, months)
    wh.spark.catalog.refreshTable(wh.name("fact_trip"))
    return wh.table("fact_trip")


def chunked_write(spark: SparkSession, rows: DataFrame, path: str,
                  chunksize: int = 100_000) -> DataFrame:
    """Writes rows so that no file holds more than ``chunksize`` rows; reads them back.

    Each task splits its output into files of at most ``chunksize`` rows,
    so memory per task stays bounded whatever the partition size.
    """
    rows.write.option("maxRecordsPerFile", chunksize).mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def page_trips(loadable: DataFrame, offset: int, limit: int) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of the loadable rows sorted by all columns.

    A global sort with ``offset``/``limit`` keeps only the page; the sort
    itself is a range-partitioned distributed sort.
    """
    order = [F.asc_nulls_first(c) for c in TRIP_COLUMNS]
    page = loadable.select(*TRIP_COLUMNS).orderBy(*order).offset(offset).limit(limit)
    from pyspark.sql import Window

    pos = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return page.select(pos.cast("long").alias("position"), *TRIP_COLUMNS).orderBy("position")
