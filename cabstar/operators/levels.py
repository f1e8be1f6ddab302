"""Lasting changes of a zone's daily demand, found by the best division of its days."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = "pu_location_id int, start_date date, end_date date, total_viajes bigint, mean_level double"
MIN_DAYS = 7


def best_runs(levels: np.ndarray, price: float, min_days: int) -> list[int]:
    """Where each run ends (exclusive) in the cheapest division of a series into runs of `min_days` or more.

    A run costs its squared differences from its own mean plus `price`. The
    search is exact: the best division of each rest of the series is found from
    the end backwards. Of equally cheap divisions, the one whose first differing
    run ends earlier is taken. A series too short for two runs is one run.
    """
    days = len(levels)
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (levels, levels**2))
    cost, end = np.full(days + 1, np.inf), np.full(days + 1, days)
    cost[days] = 0
    for start in range(days - min(min_days, days), -1, -1):
        ends = np.arange(start + min(min_days, days), days + 1)
        sums = total[ends] - total[start]
        costs = squares[ends] - squares[start] - sums**2 / (ends - start) + price + cost[ends]
        least = costs.min()
        # equal costs may differ by rounding
        first = np.flatnonzero(costs <= least + 1e-9 * max(1.0, least))[0]
        cost[start], end[start] = costs[first], ends[first]
    ends, at = [], 0
    while at < days:
        at = int(end[at])
        ends.append(at)
    return ends


def _divided(first: date, days: int, min_days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def divide(zone: pd.DataFrame) -> pd.DataFrame:
        trips = np.zeros(days, np.int64)
        trips[zone["day"]] = zone["n"]
        usual = np.array([trips[i::7].mean() for i in range(min(7, days))])[np.arange(days) % 7]
        levels = np.divide(trips, usual, out=np.zeros(days), where=usual > 0)
        mean = trips.mean()
        ends = best_runs(levels, 3 * log(days) * (mean + 1) / mean**2, min_days)
        rows = [
            (zone["pu_location_id"].iloc[0], first + timedelta(start), first + timedelta(end - 1),
             trips[start:end].sum(), levels[start:end].mean())
            for start, end in zip([0, *ends], ends)
        ]
        return pd.DataFrame(rows, columns=["pu_location_id", "start_date", "end_date", "total_viajes", "mean_level"])

    return divide


def demand_level_shifts(trips: DataFrame, first: date, last: date, min_days: int = MIN_DAYS) -> DataFrame:
    """Each zone's days from ``first`` to ``last``, divided into runs of one lasting level.

    A day's level is its number of trips relative to the mean of its weekday, so
    1 is usual and the weekly rhythm does not count. A new run must save more than
    its price, which is higher for quiet zones, whose days vary more by chance.
    Spark counts the trips of each zone and day; a zone's division sees one number
    a day, however many trips there are. Trips on other days and without a zone
    are left out; zones without trips on these days get no row.
    """
    days = (last - first).days + 1
    counts = (
        trips.where("pu_location_id is not null")
        .groupBy("pu_location_id", F.date_diff(F.to_date("tpep_pickup_datetime"), F.lit(first)).alias("day"))
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("day").between(0, days - 1))
    )
    return counts.groupBy("pu_location_id").applyInPandas(_divided(first, days, min_days), LEVELS)
