"""Lasting levels of demand against trying every division, over invented trips."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from cabstar.operators.levels import best_runs, demand_level_shifts


def divisions(days: int, least: int):
    """Every way to end runs of `least` days or more, the earliest first ends first."""
    for end in range(least, days + 1):
        if end == days:
            yield [days]
        elif days - end >= least:
            yield from ([end, *(end + later for later in rest)] for rest in divisions(days - end, least))


def cost(levels: np.ndarray, ends: list[int], price: float) -> float:
    return sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() + price for a, b in zip([0, *ends], ends))


def test_runs_are_the_cheapest():
    draw = np.random.default_rng(5)
    for case in range(40):
        levels = draw.integers(0, 4, 14) + np.repeat([0, 3 * (case % 3)], 7) / 1.0
        price, least = float(draw.choice([0.0, 0.5, 3.0])), int(draw.integers(2, 5))
        # min() keeps the first of equal costs
        best = min(divisions(14, least), key=lambda ends: round(cost(levels, ends, price), 7))
        assert best_runs(levels, price, least) == best
    assert best_runs(np.ones(3), 1.0, 7) == [3] and best_runs(np.zeros(20), 0.0, 7) == [7, 20]


def test_levels_of_zones(spark):
    first, draw = dt.date(2024, 1, 1), random.Random(3)
    last = first + dt.timedelta(55)
    trips = []
    for day in range(-2, 60):
        at = dt.datetime.combine(first, dt.time(12)) + dt.timedelta(day)
        weekend = 2 if day % 7 >= 5 else 1
        # zone 1 doubles after four weeks, zone 2 only has its weekly rhythm, zone 3 a single trip
        trips += [(1, at)] * (20 * weekend * (2 if day >= 28 else 1)) + [(2, at)] * (30 * weekend + draw.randint(-1, 1))
    trips += [(3, dt.datetime(2024, 1, 9)), (4, dt.datetime(2023, 1, 1)), (None, dt.datetime(2024, 1, 9)), (1, None)]
    rows = spark.createDataFrame(trips, "pu_location_id int, tpep_pickup_datetime timestamp_ntz")
    found = {(r[0], r[1], r[2]): r for r in demand_level_shifts(rows, first, last).collect()}
    day = lambda i: first + dt.timedelta(i)
    assert set(found) == {(1, day(0), day(27)), (1, day(28), last), (2, day(0), last), (3, day(0), last)}
    assert found[1, day(0), day(27)].total_viajes == 4 * 20 * 9
    assert found[1, day(28), last].mean_level == pytest.approx(4 / 3)
    assert found[3, day(0), last].total_viajes == 1
    assert demand_level_shifts(rows.limit(0), first, last).count() == 0
