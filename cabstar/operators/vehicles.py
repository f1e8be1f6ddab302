"""Which vehicle served each trip, if vehicles wait where their last trip ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Events of one zone within so many minutes are ordered by one task.
BLOCK_MINUTES = 10


def _block(time: str) -> Column:
    minutes = F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    return F.floor(minutes / BLOCK_MINUTES)


def vehicle_reuse(trips: DataFrame) -> DataFrame:
    """Each trip's earlier trip of the same vehicle, and the minutes it waited in between.

    A vehicle waits where it dropped its riders off. Trips, by pickup time and
    trip_id, take the one that has waited longest in their pickup zone, or a new
    one (NULL) if none waits. A zone's waiting vehicles form a queue: the m-th
    trip that finds one takes the m-th that was dropped off. How many trips
    found none follows from the most that pickups ever led drop-offs by, a
    running maximum. Sums and maxima are taken within short blocks of time
    first and carried on from block to block, so a busy zone is spread out.
    """
    events = trips.select(
        F.col("do_location_id").alias("zone"), F.lit(0).alias("is_pickup"), F.col("tpep_dropoff_datetime").alias("time"), "trip_id",
    ).unionByName(trips.select(
        F.col("pu_location_id").alias("zone"), F.lit(1).alias("is_pickup"), F.col("tpep_pickup_datetime").alias("time"), "trip_id",
    )).withColumn("block", _block("time"))

    so_far = Window.partitionBy("zone", "block").orderBy("time", "is_pickup", "trip_id")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        events.withColumn("pickups", F.sum("is_pickup").over(so_far))
        .withColumn("dropoffs", F.count(F.lit(1)).over(so_far) - F.col("pickups"))
        .withColumn("lead", F.max(F.col("pickups") - F.col("dropoffs")).over(so_far))
    )
    earlier = Window.partitionBy("zone").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    blocks = (
        counted.groupBy("zone", "block")
        .agg(F.max("pickups").alias("p"), F.max("dropoffs").alias("d"), F.max("lead").alias("most"))
        .withColumn("p0", F.coalesce(F.sum("p").over(earlier), none)).withColumn("d0", F.coalesce(F.sum("d").over(earlier), none))
        .withColumn("lead0", F.coalesce(F.max(F.col("p0") - F.col("d0") + F.col("most")).over(earlier), none))
        .select("zone", "block", "p0", "d0", "lead0")
    )
    placed = (
        counted.join(blocks, ["zone", "block"])
        .withColumn("unserved", F.greatest(none, "lead0", F.col("p0") - F.col("d0") + F.col("lead")))
        .withColumn("unserved_before", F.greatest(none, "lead0", F.coalesce(
            F.col("p0") - F.col("d0") + F.lag("lead").over(Window.partitionBy("zone", "block").orderBy("time", "is_pickup", "trip_id")),
            none)))
    )
    pickups = placed.where("is_pickup = 1").select(
        "zone", "trip_id", "time",
        F.when(F.col("unserved") == F.col("unserved_before"), F.col("p0") + F.col("pickups") - F.col("unserved")).alias("place"))
    waiting = placed.where("is_pickup = 0").select(
        "zone", (F.col("d0") + F.col("dropoffs")).alias("place"), F.col("trip_id").alias("previous_trip_id"),
        F.col("time").alias("since"))
    idle = F.timestamp_diff("MICROSECOND", F.col("since"), F.col("time")) / F.lit(60_000_000.0)
    # new vehicles have no place to look up; they stay out of the join, where they would share one key
    served = pickups.where("place is not null").join(waiting, ["zone", "place"])
    new = pickups.where("place is null").select(
        "trip_id", F.lit(None).cast("long").alias("previous_trip_id"), F.lit(None).cast("double").alias("idle_minutes"))
    return served.select("trip_id", "previous_trip_id", idle.alias("idle_minutes")).unionByName(new)
