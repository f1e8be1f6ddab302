"""Approximate and sampled summaries that stay bounded in memory.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
quantiles its mergeable quantile summaries (``percentile_approx``); both
are partial aggregates merged after the shuffle, so a hot group never
gathers its rows in one place. Heavy hitters use its frequent-items sketch
(``approx_top_k``); sampling is a hash of the trip key, so it is reproducible
without depending on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation for distinct-count estimates; 1% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01

# Accuracy parameter of percentile_approx: relative rank error is 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_routes(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per pickup date: exact trips and an estimate of distinct zone pairs."""
    route = F.struct("pu_location_id", "do_location_id")
    return (
        enriched.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("total_viajes"),
            F.approx_count_distinct(route, rsd).alias("routes_estimate"),
        )
        .orderBy("pickup_date")
    )


def group_quantiles(df: DataFrame, keys: list[str], value: str,
                    quantiles: dict[str, float],
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact group sizes and approximate quantiles of ``value`` per group."""
    qs = list(quantiles.values())
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_viajes"),
        F.percentile_approx(value, qs, accuracy).alias("_q"),
    )
    return agg.select(
        *keys, "total_viajes",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)],
    ).orderBy(*keys)


def fare_quantiles_by_zone(enriched: DataFrame) -> DataFrame:
    """Median and 90th percentile of trip revenue per pickup zone."""
    return group_quantiles(enriched, ["pu_location_id"], "total_amount",
                           {"total_p50": 0.5, "total_p90": 0.9})


def duration_quantiles_by_hour(enriched: DataFrame) -> DataFrame:
    """Median and 95th percentile of trip duration per pickup hour."""
    hour = enriched.withColumn("pickup_hour", F.hour("tpep_pickup_datetime").cast("int"))
    return group_quantiles(hour, ["pickup_hour"], "trip_duration",
                           {"duration_p50": 0.5, "duration_p95": 0.95})


def approx_top_zones(raw: DataFrame, support: float = 0.02, error: float = 0.005) -> DataFrame:
    """Pickup zone codes holding at least ``support`` of all rows, with estimates.

    One aggregate keeps a bounded frequent-items sketch, with enough counters
    that each estimate is within ``error`` * N of the exact count, and counts the
    rows N beside it. Codes are reported when their estimate reaches
    ``support - error``: every code at or above ``support`` is then reported and
    none below ``support - 2*error``.
    """
    least = support - error
    most = math.ceil(1 / (least - error))  # no more codes can be that frequent
    tracked = max(most, math.ceil(8 / error))
    found = raw.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(PULocationID, {most}, {tracked})").alias("top")
    )
    return (
        found.select("n", F.inline("top"))
        .where(F.col("count") >= F.lit(least) * F.col("n"))
        .select(F.col("item").cast("int").alias("PULocationID"), F.col("count").alias("count_estimate"))
        .orderBy(F.desc("count_estimate"), "PULocationID")
    )


def sample_trips(fct: DataFrame, fraction: float = 0.01, seed: int = 7,
                 strata: str = "pickup_hour",
                 fractions: dict[int, float] | None = None) -> DataFrame:
    """A reproducible Bernoulli sample of trips, stratified by ``strata``.

    Each trip is kept when a seeded hash of its trip_id falls below its
    stratum's fraction (``fraction`` unless ``fractions`` says otherwise),
    so the same seed gives the same sample on any cluster layout.
    """
    u = (F.xxhash64(F.lit(seed), F.col("trip_id")).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    if fractions:
        mapping = F.create_map(*[x for kv in fractions.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        p = F.coalesce(mapping[F.col(strata)], F.lit(fraction))
    else:
        p = F.lit(fraction)
    return fct.where(u < p)
