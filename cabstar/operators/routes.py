"""Fastest routes between zones, by joining the legs that trips took."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.plans.workspace import stored

ENDS = ["from_location_id", "to_location_id"]


def _joined(routes: DataFrame) -> DataFrame:
    """The fastest way between two zones by two known routes: both ends, minutes and the zone between."""
    first = routes.select("from_location_id", F.col("to_location_id").alias("via"), F.col("minutes").alias("_first"))
    second = routes.select(F.col("from_location_id").alias("via"), "to_location_id", F.col("minutes").alias("_second"))
    both = first.join(second, "via").where("from_location_id <> to_location_id")
    minutes = F.col("_first") + F.col("_second")
    return both.groupBy(*ENDS).agg(F.min(minutes).alias("_minutes"), F.min_by("via", minutes).alias("via"))


def fastest_routes(trips: DataFrame) -> DataFrame:
    """The least travel time between any two zones over any number of legs.

    A leg's time is the mean duration of the trips that took it. Each round joins
    the routes found so far with each other, which doubles the legs they can
    have, until none gets faster. The tables hold one row for each pair of zones,
    however many trips there are. ``direct_minutes`` is NULL without a direct leg.
    """
    ends = trips.where("pu_location_id <> do_location_id").groupBy(
        F.col("pu_location_id").alias("from_location_id"), F.col("do_location_id").alias("to_location_id"))
    legs = stored(ends.agg(F.avg("trip_duration").alias("direct_minutes")), "legs")
    routes = legs.select(*ENDS, F.col("direct_minutes").alias("minutes"), F.array(*ENDS).alias("route"))
    while True:
        faster = stored(
            _joined(routes).join(routes, ENDS, "left").where("minutes is null or _minutes < minutes")
            .select(*ENDS, F.col("_minutes").alias("minutes"), "via"), "faster")
        if faster.isEmpty():
            return routes.join(legs, ENDS, "left").select(*ENDS, "minutes", "direct_minutes", "route")
        start = routes.select("from_location_id", F.col("to_location_id").alias("via"), F.col("route").alias("_start"))
        end = routes.select(F.col("from_location_id").alias("via"), "to_location_id", F.col("route").alias("_end"))
        route = F.concat("_start", F.slice("_end", F.lit(2), F.size("_end")))
        found = faster.join(start, ["from_location_id", "via"]).join(end, ["via", "to_location_id"])
        routes = stored(
            routes.join(faster, ENDS, "left_anti").unionByName(found.select(*ENDS, "minutes", route.alias("route"))), "routes")
