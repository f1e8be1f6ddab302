"""Demand alarms against a plain count of every hour, over invented trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from math import sqrt

from cabstar.streaming.alarms import demand_alarms

SCHEMA = "pu_location_id int, tpep_pickup_datetime timestamp_ntz, fare_amount double"
START = dt.datetime(2024, 1, 1, 5)


def made_up_trips() -> list[tuple]:
    """Zone 1 has a steady hour that falls silent, zone 2 a sudden rush, zone 3 begins late, zone 4 ends early."""
    draw, trips = random.Random(8), [(1, START, 1.0)]
    for day in range(1, 66):
        at = dt.datetime(2024, 1, 1, 8) + dt.timedelta(day)
        trips += [(1, at + dt.timedelta(minutes=draw.randrange(60)), 1.0) for _ in range(0 if day in (40, 65) else 30)]
        trips += [(2, at + dt.timedelta(hours=draw.randrange(9)), 1.0) for _ in range(60 if day == 50 else 3)]
        trips += [(3, at, 1.0)] * (9 if day in (45, 64) else 0) + [(4, at, 1.0)] * (20 if day < 10 else 0)
    # the last hour of all begins with its only trip
    return [*trips, (2, dt.datetime(2024, 3, 6, 20), 1.0), (None, START + dt.timedelta(1), 1.0)]


def slow_alarms(trips: list[tuple]) -> set[tuple]:
    counts = Counter((zone, at.replace(minute=0)) for zone, at, _ in trips if zone)
    hour, found = START + dt.timedelta(28), set()
    while hour <= max(at for _, at in counts):
        for zone in {zone for zone, _ in counts}:
            n, usual = counts[zone, hour], sum(counts[zone, hour - dt.timedelta(7 * i)] for i in (1, 2, 3, 4)) / 4
            if abs(n - usual) > 3 * sqrt(usual + 1):
                found.add((zone, hour, n, usual, "high" if n > usual else "low"))
        hour += dt.timedelta(hours=1)
    return found


def test_alarms_are_the_same_however_days_land(spark, scratch_dir):
    trips = made_up_trips()
    expected = slow_alarms(trips)
    assert {(zone, kind) for zone, _, _, _, kind in expected} >= {(1, "low"), (2, "high"), (3, "high")}
    for name, ends in (("one", [99]), ("several", [20, 36, 41, 99])):
        folder, begin = f"{scratch_dir}/{name}", -1
        for end in ends:
            landed = [t for t in trips if begin < (t[1] - dt.datetime(2024, 1, 1)).days <= end]
            spark.createDataFrame(landed, SCHEMA).write.mode("append").parquet(f"{folder}/landing")
            run = lambda: demand_alarms(
                spark.readStream.schema(SCHEMA).parquet(f"{folder}/landing"), START, f"{folder}/alarms", f"{folder}/checkpoint")
            found, begin = run().collect(), end
            seen = max(t[1] for t in landed)
            assert {tuple(r) for r in found} == {r for r in expected if r[1] <= seen} and len(found) == len({r[:2] for r in found})
        assert len(run().collect()) == len(expected)  # a new start without new trips
