"""The zone dimension with its earlier labels.

Only versions are stored, one row for each time a zone got labels. When a
version ended follows from the next one, so an update appends rows and changes none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.operators.joins import broadcast_if_small
from cabstar.plans.warehouse import Warehouse

LABELS = ["zone", "borough", "service_zone"]


def with_validity(versions: DataFrame) -> DataFrame:
    """Zone versions with the date each was replaced (valid_to) and whether it still holds."""
    in_time = Window.partitionBy("location_id").orderBy(F.asc_nulls_first("valid_from"))
    valid_to = F.lead("valid_from").over(in_time)
    return versions.select(
        "location_id", "borough", "zone", "service_zone", "valid_from",
        valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
    )


def changed_zones(current: DataFrame, lookup: DataFrame, since: str) -> DataFrame:
    """New versions for the lookup's zones that are unknown or have other labels.

    A code listed several times is unchanged if any of its rows has the current
    labels; otherwise the row first by zone, borough and service zone counts.
    """
    held = current.select(F.col("location_id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in LABELS])
    same = reduce(lambda a, c: a & F.col(c).eqNullSafe(F.col(f"_{c}")), LABELS, F.col("_id").isNotNull())
    order = [part for c in LABELS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    listed = lookup.where("location_id is not null").join(held, F.col("location_id") == F.col("_id"), "left")
    picked = listed.groupBy("location_id").agg(F.min(F.struct((~same).alias("changed"), *order)).alias("row"))
    return picked.where("row.changed").select(
        "location_id", "row.borough", "row.zone", "row.service_zone", F.lit(since).cast("date").alias("valid_from")
    )


def update_zone_history(wh: Warehouse, lookup: DataFrame, since: str) -> DataFrame:
    """Adds the lookup's changed labels, valid from ``since``, and returns all versions.

    The first run starts from the stored zone dimension, whose labels have no
    first date. Running it again with the same lookup adds nothing. Changes must
    come in order of their dates.
    """
    wh.ensure_zone_versions()
    name = wh.name("zone_versions")
    if wh.table("zone_versions").isEmpty():
        wh.append("zone_versions", wh.table("dim_location").withColumn("valid_from", F.lit(None).cast("date")))
        wh.spark.catalog.refreshTable(name)
    versions = wh.table("zone_versions")
    changes = changed_zones(with_validity(versions).where("is_current"), lookup, since)
    if not changes.isEmpty():
        if not versions.where(F.col("valid_from") >= F.lit(since).cast("date")).isEmpty():
            raise ValueError(f"labels from {since} or later are already stored")
        wh.append("zone_versions", changes)
        wh.spark.catalog.refreshTable(name)
    return with_validity(wh.table("zone_versions"))


def labels_at_pickup(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Trips with the zone names and boroughs in force when they began.

    A version holds from ``valid_from`` until the next one; the first also holds
    for all earlier time. Each zone's versions travel as one list, so a trip meets
    one row for each of its zones and is not shuffled. Trips without a pickup
    time or a known zone are left out.
    """
    history = versions.where("location_id is not null").groupBy("location_id").agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "zone", "borough"))).alias("_versions"))
    history = broadcast_if_small(history)
    out = fact.where("tpep_pickup_datetime is not null")
    for code, zone, borough in (("pu_location_id", "partida", "pu_borough"), ("do_location_id", "llegada", "do_borough")):
        begun = F.filter("_versions", lambda v: F.coalesce(
            v["valid_from"].cast("timestamp_ntz") <= F.col("tpep_pickup_datetime"), F.lit(True)))
        held = F.get("_versions", F.greatest(F.size(begun) - 1, F.lit(0)))
        out = (
            out.join(history, out[code] == history["location_id"]).withColumn("_held", held)
            .withColumns({zone: F.col("_held.zone"), borough: F.col("_held.borough")}).drop("location_id", "_versions", "_held")
        )
    return out.select("trip_id", "partida", "pu_borough", "llegada", "do_borough")
