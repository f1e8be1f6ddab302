"""Near-equal embeddings by spherical-cap filters.

Filter directions form a product code: the vector is cut into blocks, and each
combination of one short random codeword per block is a direction. A vector
belongs to all directions within a cap around it, just wide enough to hold a
given number of them, which a search over the blocks lists without trying all.
Larger tables have more directions, and each vector then belongs to more of
them, so that similar vectors share one with the same high probability; pairs
that do are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.llm.common import stored
from cabstar.llm.components import connected_components

LEAST_COSINE = 0.9
#: Filters that a vector belongs to at least; more find more of the pairs.
CAUGHT = 24
#: Share of the pairs just at the least cosine that must have a filter in common.
RECALL = 0.98
#: Vectors of one filter, on average; the number of filters follows from it.
FILTER_SIZE = 250
#: Largest part of a crowded filter that is compared in one piece.
PIECE = 2000
BLOCKS = 3

USABLE = (
    "size(embedding) > 0 and exists(embedding, x -> x <> 0)"
    " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
)


@lru_cache(maxsize=8)
def product_code(dims: int, codewords: int) -> list[np.ndarray]:
    """One codebook of random unit codewords for each block of the vector."""
    rng = np.random.default_rng(dims)
    books = [rng.standard_normal((codewords, len(part))) for part in np.array_split(np.arange(dims), min(BLOCKS, dims))]
    return [book / np.linalg.norm(book, axis=1, keepdims=True) for book in books]


@lru_cache(maxsize=8)
def _ranks(blocks: int, codewords: int, caught: int) -> np.ndarray:
    """The rank combinations that can be among the `caught` best sums of one codeword per block.

    A combination of ranks a, b, c is beaten by all with smaller ranks, so
    (a + 1)(b + 1)(c + 1) - 1 others are at least as good.
    """
    grid = np.indices([min(caught, codewords)] * blocks).reshape(blocks, -1)
    return grid[:, (grid + 1).prod(axis=0) <= caught]


def filters_of(vectors: np.ndarray, codewords: int, caught: int = CAUGHT) -> np.ndarray:
    """The `caught` filters nearest to each unit vector, in ascending order."""
    books = product_code(vectors.shape[1], codewords)
    ranks, end = _ranks(len(books), codewords, caught), 0
    codes, total = np.zeros((len(vectors), 1), np.int64), 0.0
    for book, rank in zip(books, ranks, strict=True):
        scores = vectors[:, end : end + book.shape[1]] @ book.T
        end += book.shape[1]
        best = np.argsort(-scores, axis=1, kind="stable")[:, : rank.max() + 1][:, rank]
        codes, total = codes * codewords + best, total + np.take_along_axis(scores, best, axis=1)
    nearest = np.argsort(-total, axis=1, kind="stable")[:, :caught]
    return np.sort(np.take_along_axis(codes, nearest, axis=1), axis=1)


def pairs_at(dims: int, cosine: float, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, and for each another one at the given cosine."""
    one, two = np.random.default_rng(seed).standard_normal((2, count, dims))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    two -= (one * two).sum(axis=1, keepdims=True) * one
    two /= np.linalg.norm(two, axis=1, keepdims=True)
    return one, cosine * one + np.sqrt(1 - cosine**2) * two


def shared(one: np.ndarray, two: np.ndarray, codewords: int, caught: int) -> float:
    """Share of the pairs with a filter in common."""
    both = np.sort(np.concatenate([filters_of(one, codewords, caught), filters_of(two, codewords, caught)], axis=1), axis=1)
    return float((both[:, 1:] == both[:, :-1]).any(axis=1).mean())


@lru_cache(maxsize=64)
def filter_plan(dims: int, count: int, least: float) -> tuple[int, int]:
    """Codewords a block, and filters a vector, with which random pairs at cosine `least` are found at RECALL."""
    caught = CAUGHT
    pairs = pairs_at(dims, min(least, 1.0), 4000) if dims > 1 else None
    while True:
        codewords = max(16, round((count * caught / FILTER_SIZE) ** (1 / BLOCKS)))
        if pairs is None or caught >= codewords ** min(BLOCKS, dims) or shared(*pairs, codewords, caught) >= RECALL:
            return codewords, caught
        caught += caught // 4


def _unit(vectors: pd.Series) -> np.ndarray:
    every = np.stack([np.asarray(v, np.float64) for v in vectors])
    every /= np.abs(every).max(axis=1, keepdims=True)
    return every / np.linalg.norm(every, axis=1, keepdims=True)


def _compare(key: tuple, group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Linked copies of each vector in one filter, and links that connect what is linked here.

    A pair is counted in the first filter it shares, so no pair counts twice.
    """
    _, here, first, second = key
    unit, part = _unit(group["embedding"]), group["part"].to_numpy()
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    if first != second:
        linked &= part[:, None] != part[None, :]
    rows = np.flatnonzero(linked.any(axis=1))
    linked = linked[np.ix_(rows, rows)]
    earlier = [f[f < here] for f in (np.asarray(x) for x in group["filters"].iloc[rows])]
    names, column = np.unique(np.concatenate([*earlier, np.empty(0, np.int64)]), return_inverse=True)
    member = np.zeros((len(rows), len(names)), np.float32)
    member[np.repeat(np.arange(len(rows)), [len(x) for x in earlier]), column] = 1
    counted = linked & (member @ member.T == 0)
    no, copies = group["no"].to_numpy()[rows], group["copies"].to_numpy()[rows]
    head, left = np.full(len(rows), -1), np.ones(len(rows), bool)
    for i in range(len(rows)):
        front = np.array([i]) if left[i] else np.empty(0, int)
        while len(front):
            left[front], head[front] = False, i
            front = np.flatnonzero(linked[front].any(axis=0) & left)
    return pd.DataFrame({"no": no, "links": counted @ copies, "head": no[head] if len(rows) else no})


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = LEAST_COSINE,
) -> DataFrame:
    """Link vectors with a cosine of at least `least` and group them.

    Returns one row per input row: vec_id, n_links (other rows linked
    directly), component_id (smallest non-null id reachable) and kept (the id
    is its group's component_id). Equal vectors are compared once. Vectors of
    different lengths are never linked; NULL and zero vectors and those with
    NULL or non-finite components are linked to nothing. The filters may miss
    a few pairs near the limit, but every pair reported is exact.
    """

    def list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for _, same in frame.groupby(frame["embedding"].map(len)):
                for i in range(0, len(same), 1000):
                    some = same.iloc[i : i + 1000]
                    found = filters_of(_unit(some["embedding"]), *plans[len(some["embedding"].iloc[0])]).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some["no"]), pa.array(found, pa.list_(pa.int64()))], ["no", "filters"]
                    )

    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"))
    classes = stored(
        rows.where(USABLE).groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("no", F.monotonically_increasing_id()),
        "vectors",
    )
    lengths = classes.groupBy(F.size("embedding").alias("dims")).agg(F.count("*").alias("n")).collect()
    plans = {r.dims: filter_plan(r.dims, r.n, least) for r in lengths}
    filters = stored(classes.select("no", "embedding").mapInArrow(list_filters, "no bigint, filters array<bigint>"), "filters")
    members = classes.join(filters, "no").select(
        "no", "copies", "embedding", "filters", F.size("embedding").alias("dims"), F.explode("filters").alias("filter")
    )
    sizes = (
        members.groupBy("dims", "filter").agg(F.count("*").alias("n")).where("n > 1")
        .select("dims", "filter", F.ceil(F.col("n") / PIECE).cast("int").alias("parts"))
    )
    # a crowded filter is cut into parts, and each pair of parts is compared on its own
    part = F.pmod(F.xxhash64("no"), F.col("parts")).cast("int")
    pieces = (
        members.join(sizes, ["dims", "filter"]).withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"one": F.least("part", "other"), "two": F.greatest("part", "other")})
    )
    found = stored(
        pieces.select("dims", "filter", "one", "two", "part", "no", "copies", "embedding", "filters")
        .groupBy("dims", "filter", "one", "two")
        .applyInPandas(lambda key, group: _compare(key, group, least), "no bigint, links bigint, head bigint"),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("no").alias("a"), F.col("head").alias("b")))
    links = found.groupBy("no").agg(F.sum("links").alias("links"))
    facts = (
        classes.join(links, "no", "left").join(groups.withColumnRenamed("node", "no"), "no", "left")
        .withColumn("component", F.coalesce("component", "no"))
    )
    heads = facts.groupBy("component").agg(F.min("first").alias("component_id"))
    facts = facts.join(heads, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    usable = F.when(F.expr(USABLE), F.col("embedding"))
    out = rows.select("vec_id", usable.alias("embedding")).join(facts, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
