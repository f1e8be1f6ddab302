"""Labelling, measuring and filtering stored trips, and the trip fact mart.

The validity rules are written once, as column predicates, and Catalyst
places them directly above the fact scan (the distance rule reaches the
Parquet reader as a pushed filter) before the broadcast joins run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions import calendar_columns, charge_total, trip_duration
from cabstar.operators.joins import StarDimensions, label_trips
from cabstar.schemas import CHARGES

ENRICHED_COLUMNS = [
    "trip_id", "vendor_id", "vendor_name", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "trip_duration", "passenger_count", "trip_distance", "ratecode_id", "ratecode_desc",
    "store_and_fwd_flag", "pu_location_id", "partida", "pu_borough", "do_location_id",
    "llegada", "do_borough", "payment_type", "payment_desc", *CHARGES, "total_amount",
]

FCT_TRIPS_COLUMNS = [
    "trip_id", "vendor_name", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_duration",
    "pickup_hour", "pickup_day_number", "pickup_day_name", "pickup_month", "passenger_count",
    "trip_distance", "ratecode_desc", "store_and_fwd_flag", "partida", "pu_borough", "llegada",
    "do_borough", "payment_desc", *CHARGES, "total_amount",
]

STAR_JOIN_COLUMNS = ["trip_id", "vendor_name", "ratecode_desc", "partida", "pu_borough",
                     "llegada", "do_borough", "payment_desc"]


def positive_distance_rule() -> Column:
    """Distance strictly above zero; NULL fails."""
    return F.col("trip_distance") > 0


def positive_duration_rule() -> Column:
    """Drop-off strictly after pickup, to the microsecond; NULL fails."""
    return F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")


def positive_total_rule() -> Column:
    """The eight charges add up to more than zero; a NULL charge fails."""
    return charge_total() > 0


def valid_trip_rule() -> Column:
    """All three validity rules, as a filter: a NULL operand fails the trip.

    Kept as a plain conjunction so the distance rule reaches the Parquet
    reader as a pushed filter.
    """
    return positive_distance_rule() & positive_duration_rule() & positive_total_rule()


def positive_distance(fact: DataFrame) -> DataFrame:
    return fact.where(positive_distance_rule())


def positive_duration(fact: DataFrame) -> DataFrame:
    return fact.where(positive_duration_rule())


def positive_total(fact: DataFrame) -> DataFrame:
    return fact.where(positive_total_rule())


def trip_measures(fact: DataFrame) -> DataFrame:
    """Each trip's duration in minutes and its total from the eight charges."""
    return fact.select(
        "trip_id",
        trip_duration().alias("trip_duration"),
        charge_total().alias("total_amount"),
    )


def calendar(fact: DataFrame) -> DataFrame:
    """Pickup hour, weekday number and name, and month for every trip."""
    cal = calendar_columns()
    return fact.select("trip_id", *[c.alias(n) for n, c in cal.items()])


def star_join(fact: DataFrame, dims: StarDimensions) -> DataFrame:
    """Trips with their vendor, rate-code, payment and both zone labels; no filter."""
    return label_trips(fact, dims).select(*STAR_JOIN_COLUMNS)


def enriched_trips(fact: DataFrame, dims: StarDimensions,
                   keep: list[str] | None = None) -> DataFrame:
    """Labelled, measured and filtered trips: the 28-column enriched view.

    Repeated trips stay. ``keep`` names fact columns carried after the 28.
    """
    labelled = label_trips(fact.where(valid_trip_rule()), dims)
    return labelled.select(
        *[
            trip_duration().alias(c) if c == "trip_duration"
            else charge_total().alias(c) if c == "total_amount"
            else F.col(c)
            for c in ENRICHED_COLUMNS
        ],
        *(keep or []),
    )


def fct_trips(enriched: DataFrame) -> DataFrame:
    """Enriched trips without code columns, plus pickup calendar columns."""
    cal = calendar_columns()
    return enriched.select(*[cal[c].alias(c) if c in cal else F.col(c) for c in FCT_TRIPS_COLUMNS])
