"""Dimension joins of the star schema.

Dimensions are tiny next to the trips (a few rows per code, one per zone),
so they are broadcast and the trips are never shuffled for a label. A
broadcast only happens behind a row-count check; a dimension that somehow
grows past the bound is joined with a regular shuffle join instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.sources.code_lists import dim_payment_type, dim_ratecode, dim_vendor

# Largest dimension that is broadcast to every task.
DIMENSION_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is bounded even
    for a large input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def zone_role(zones: DataFrame, prefix: str) -> DataFrame:
    """The zone dimension renamed for its pickup ('pu') or drop-off ('do') role."""
    name_col = "partida" if prefix == "pu" else "llegada"
    return zones.select(
        F.col("location_id").alias(f"{prefix}_location_id"),
        F.col("zone").alias(name_col),
        F.col("borough").alias(f"{prefix}_borough"),
    )


@dataclass
class StarDimensions:
    """The four dimension tables a trip is labelled with.

    The zone dimension's broadcast check runs once per instance and is
    remembered, so several joins against it cost one bounded count.
    """

    vendors: DataFrame
    ratecodes: DataFrame
    payments: DataFrame
    zones: DataFrame
    _zones_small: bool | None = field(default=None, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, zones: DataFrame) -> "StarDimensions":
        """The fixed code lists with the given zone dimension."""
        return cls(dim_vendor(spark), dim_ratecode(spark), dim_payment_type(spark), zones)

    def zones_small(self) -> bool:
        if self._zones_small is None:
            self._zones_small = fits_broadcast(self.zones)
        return self._zones_small

    def zone_role(self, prefix: str) -> DataFrame:
        role = zone_role(self.zones, prefix)
        return F.broadcast(role) if self.zones_small() else role


def label_trips(trips: DataFrame, dims: StarDimensions) -> DataFrame:
    """Inner-joins trips to the five dimension roles.

    A NULL code or a code without a label drops the trip. The code
    dimensions are fixed lists and are broadcast directly; the zone
    dimension, used for pickup and drop-off, after its size check.
    """
    pay = dims.payments.withColumnRenamed("payment_type_id", "payment_type")
    return (
        trips.join(F.broadcast(dims.vendors), "vendor_id")
        .join(F.broadcast(dims.ratecodes), "ratecode_id")
        .join(dims.zone_role("pu"), "pu_location_id")
        .join(dims.zone_role("do"), "do_location_id")
        .join(F.broadcast(pay), "payment_type")
    )


def with_label_flag(trips: DataFrame, dims: StarDimensions, flag: str = "_labelled") -> DataFrame:
    """Adds ``flag``: True when all five codes of the trip have a label.

    The same broadcast joins as :func:`label_trips`, but left joins that only
    mark a match, so every trip is kept and can be counted in the same pass.
    """
    keys = [
        ("vendor_id", dims.vendors.select(F.col("vendor_id").alias("_k"))),
        ("ratecode_id", dims.ratecodes.select(F.col("ratecode_id").alias("_k"))),
        ("payment_type", dims.payments.select(F.col("payment_type_id").alias("_k"))),
    ]
    out = trips
    hits = []
    for i, (col, k) in enumerate(keys):
        side = F.broadcast(k.distinct().select(F.col("_k").alias(f"_k{i}"),
                                               F.lit(True).alias(f"_h{i}")))
        out = out.join(side, out[col] == side[f"_k{i}"], "left").drop(f"_k{i}")
        hits.append(f"_h{i}")
    for j, prefix in enumerate(("pu", "do"), start=len(keys)):
        zone_keys = dims.zones.select(F.col("location_id").alias(f"_k{j}")).distinct()
        side = zone_keys.select(f"_k{j}", F.lit(True).alias(f"_h{j}"))
        if dims.zones_small():
            side = F.broadcast(side)
        out = out.join(side, out[f"{prefix}_location_id"] == side[f"_k{j}"], "left").drop(f"_k{j}")
        hits.append(f"_h{j}")
    labelled = F.lit(True)
    for h in hits:
        labelled = labelled & F.col(h).isNotNull()
    return out.withColumn(flag, labelled).drop(*hits)
