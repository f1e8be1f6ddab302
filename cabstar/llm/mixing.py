"""Mixing sources to target weights with a proportionally fair schedule.

Each source is cut into blocks of equal size. Block j of a source with weight
w may start at slot j / w and must be done by slot (j + 1) / w; taking the
block with the earliest deadline at every slot keeps each source within one
block of its target at any point of the mix. A source's blocks are cut from its
documents repeated without end, so they are full however small the source is.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that the whole corpus is cut into.
BLOCKS = 500
#: Steps in which the place of a document inside its source is measured.
CELLS = 4096
#: Slots after which the order of sources starts again; weights are multiples of 1 / PERIOD.
PERIOD = 1000
#: Without target weights, a source weighs as much as its size to this power.
FLATTEN = 0.8


def shares(weights: dict[str, float], period: int) -> dict[str, int]:
    """Whole slots per period for each source: at least one, and `period` in total."""
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    given = {s: max(1, int(x)) for s, x in exact.items()}
    order = sorted(exact, key=lambda s: (given[s] - exact[s], s))
    while (short := period - sum(given.values())) > 0:
        for source in order[:short]:
            given[source] += 1
    while sum(given.values()) > period:
        given[max(given, key=lambda s: (given[s] - exact[s], given[s] > 1, s))] -= 1
    return given


def fair_order(given: dict[str, int], period: int) -> list[str]:
    """The source of every slot of one period, earliest deadline first."""
    waiting = [(0, source, 0) for source in sorted(given)]
    heapq.heapify(waiting)
    ready, order = [], []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, turn = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(turn + 1) * period // given[source]), source, turn))
        _, source, turn = heapq.heappop(ready)
        order.append(source)
        if turn + 1 < given[source]:
            heapq.heappush(waiting, ((turn + 1) * period // given[source], source, turn + 1))
    return order


def schedule(blocks: dict[str, int], weights: dict[str, float], period: int = PERIOD) -> list[tuple[str, int, int, int]]:
    """(source, block, epoch, slot) until every block of every source was given once.

    A source that runs out before that starts again with its first block.
    """
    period = max(period, 10 * len(blocks))
    order = fair_order(shares(weights, period), period)
    given, left, slots = dict.fromkeys(blocks, 0), len(blocks), []
    while left:
        source = order[len(slots) % period]
        epoch, block = divmod(given[source], blocks[source])
        slots.append((source, block, epoch, len(slots)))
        given[source] += 1
        left -= given[source] == blocks[source]
    return slots


def mixed(
    docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", blocks: int = BLOCKS,
) -> DataFrame:
    """Add `mix_slot` and `mix_epoch`, the place of each document in the mix.

    weights: target share of the characters by source; sources it does not
    name are left out on purpose. By default all sources take part, the
    smaller ones somewhat above their size. No document of a named source is
    dropped: where a source is too small for its weight its documents appear
    again with the next epoch, up to that weight. A NULL source counts as the source "", and
    NULL or empty texts as one character. No rows in, no rows out.
    """
    source = F.coalesce(F.col(source_col), F.lit(""))
    size = F.greatest(F.length(F.coalesce(F.col(text_col), F.lit(""))), F.lit(1))
    cell = F.pmod(F.xxhash64(F.lit("mix"), id_col, text_col), F.lit(CELLS))
    sizes = docs.groupBy(source.alias("_source"), cell.alias("_cell")).agg(F.sum(size).alias("size"))
    if weights is not None:
        sizes = sizes.where(F.col("_source").isin([s for s, w in weights.items() if w > 0]))
    sizes = sizes.persist()  # at most CELLS rows for each source
    totals = {r["_source"]: r["size"] for r in sizes.groupBy("_source").agg(F.sum("size").alias("size")).collect()}
    block_size = max(1, -(-sum(totals.values()) // blocks))
    wanted = {s: weights[s] if weights else n**FLATTEN for s, n in totals.items()}
    # the shortest mix that has all of every source, and the characters each source gives to it
    length = max((n / wanted[s] for s, n in totals.items()), default=0)
    given = {s: max(n, round(wanted[s] * length)) for s, n in totals.items()}
    counts = {s: -(-n // block_size) for s, n in given.items()}
    turns = [(s, block, slot) for s, block, epoch, slot in schedule(counts, wanted) if epoch == 0] if counts else []
    slots = docs.sparkSession.createDataFrame(turns, "_source string, _block bigint, mix_slot bigint")
    ends = docs.sparkSession.createDataFrame([(s, n, given[s]) for s, n in totals.items()], "_source string, _size bigint, _given bigint")
    before = F.sum("size").over(Window.partitionBy("_source").orderBy("_cell")) - F.col("size")
    places = sizes.select("_source", "_cell", before.alias("_before")).join(ends, "_source")
    # a document comes again each time its source has been given once more
    last = F.floor((F.col("_given") - 1 - F.col("_before")) / F.col("_size")).cast("int")
    block = F.floor((F.col("mix_epoch") * F.col("_size") + F.col("_before")) / block_size)
    own: list[Column] = [F.col(c) for c in docs.columns if c not in ("mix_slot", "mix_epoch")]
    dealt = docs.drop("mix_slot", "mix_epoch").withColumns({"_source": source, "_cell": cell}).join(F.broadcast(places), ["_source", "_cell"])
    repeated = dealt.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), last))).withColumn("_block", block)
    return repeated.join(F.broadcast(slots), ["_source", "_block"]).select(*own, "mix_slot", "mix_epoch")


def in_mix_order(dealt: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed documents sorted by their slots."""
    return dealt.orderBy("mix_slot", F.xxhash64(id_col))
