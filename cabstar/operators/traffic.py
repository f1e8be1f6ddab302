"""Trips on the road over time, and trips priced unlike others on their route.

Both reduce the trips with partial aggregates first: to the net change of trips
on the road per moment, and to the number of trips per route and amount. Windows
only run over those, so a busy hour or route never gathers its trips in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions import to_money

HOUR = 3_600_000_000  # microseconds


def _epoch() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Trips on the road in every clock hour that has any: at its start and at most.

    A trip counts from its pickup up to, but not including, its drop-off, so one
    that ends as another begins does not overlap it. Pickup and drop-off must not
    be NULL. Returns hour_start, at_start and peak.
    """
    def change(column: str, by: int) -> Column:
        moment = F.timestamp_diff("MICROSECOND", _epoch(), F.col(column))
        return F.struct(moment.alias("moment"), F.lit(by).alias("change"))

    events = F.array(change("tpep_pickup_datetime", 1), change("tpep_dropoff_datetime", -1))
    moments = (
        trips.select(F.inline(events)).groupBy("moment").agg(F.sum("change").alias("net"))
        .withColumn("hour", F.col("moment") - F.pmod("moment", F.lit(HOUR)))
    )
    so_far = F.sum("net").over(Window.partitionBy("hour").orderBy("moment"))
    hours = moments.withColumn("so_far", so_far).groupBy("hour").agg(
        F.sum("net").alias("net"), F.max("so_far").alias("most"),
        F.sum(F.when(F.col("moment") == F.col("hour"), F.col("net")).otherwise(0)).alias("first"),
    )
    # one row for each hour with a pickup or drop-off, however many trips there are
    in_order = Window.orderBy("hour")
    after = F.sum("net").over(in_order)
    levels = hours.select(
        "hour", after.alias("after"), (after - F.col("net") + F.col("first")).alias("at_start"),
        (after - F.col("net") + F.greatest("first", "most")).alias("peak"),
        F.lead("hour").over(in_order).alias("next"),
    )
    # trips still on the road fill the hours up to the next change
    last = F.when(F.col("after") > 0, F.col("next") - HOUR).otherwise(F.col("hour"))
    spread = levels.withColumn("at", F.explode(F.sequence("hour", last, F.lit(HOUR))))
    own = F.col("at") == F.col("hour")
    return spread.select(
        (_epoch() + F.make_dt_interval(F.lit(0), (F.col("at") / HOUR).cast("int"))).alias("hour_start"),
        F.when(own, F.col("at_start")).otherwise(F.col("after")).alias("at_start"),
        F.when(own, F.col("peak")).otherwise(F.col("after")).alias("peak"),
    ).where("peak > 0").orderBy("hour_start")


def route_fare_outliers(trips: DataFrame) -> DataFrame:
    """Trips far above or below the usual amount of their route.

    A route is a pair of pickup and drop-off zones. Usual is what lies within one
    and a half times the distance between the route's exact quartiles (q1, q3),
    in whole cents. Returns trip_id, the zones, amount, route_trips, q1 and q3.
    """
    route = ["pu_location_id", "do_location_id"]
    amount = F.round(to_money("total_amount"), 2).cast("decimal(18,2)")
    priced = trips.select("trip_id", *route, amount.alias("amount"))
    amounts = priced.groupBy(*route, "amount").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*route)
    ranked = amounts.select(
        *route, "amount", F.sum("n").over(whole.orderBy("amount")).alias("up_to"), F.sum("n").over(whole).alias("route_trips")
    )
    quartile = lambda k: F.min(F.when(F.col("up_to") * 4 >= F.col("route_trips") * k, F.col("amount")))
    usual = ranked.groupBy(*route, "route_trips").agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    spread = (F.col("q3") - F.col("q1")) * 3
    far = ((F.col("amount") - F.col("q3")) * 2 > spread) | ((F.col("q1") - F.col("amount")) * 2 > spread)
    return priced.join(usual, route).where(far).select("trip_id", *route, "amount", "route_trips", "q1", "q3")
