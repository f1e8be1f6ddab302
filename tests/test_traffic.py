"""Trips in progress and route outliers against plain counting over small invented trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

from cabstar.operators.traffic import route_fare_outliers, trips_in_progress
from cabstar.operators.vehicles import vehicle_reuse

TIMES = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
PRICED = "trip_id bigint, pu_location_id int, do_location_id int, total_amount double"


def test_trips_in_progress_match_counting(spark):
    draw, day, minute = random.Random(3), dt.datetime(2024, 3, 9), dt.timedelta(minutes=1)
    trips = []
    for _ in range(150):
        start = day + draw.randrange(0, 3 * 1440, 5) * minute
        trips.append((start, start + draw.choice([5, 20, 60, 400]) * minute))
    far = dt.datetime(2024, 4, 1, 7, 30)
    trips += [trips[0], (far, far + 30 * minute), (far + 30 * minute, far + 90 * minute)]

    expected = []
    hour = day
    while hour < far + dt.timedelta(days=1):
        end = hour + dt.timedelta(hours=1)
        moments = {hour} | {a for a, _ in trips if hour <= a < end}
        on_road = {m: sum(a <= m < b for a, b in trips) for m in moments}
        if max(on_road.values()):
            expected.append((hour, on_road[hour], max(on_road.values())))
        hour = end
    found = trips_in_progress(spark.createDataFrame(trips, TIMES))
    assert [tuple(r) for r in found.collect()] == expected
    assert trips_in_progress(spark.createDataFrame([], TIMES)).count() == 0


def test_route_outliers_match_sorting(spark):
    draw = random.Random(4)
    trips = [
        (i, draw.choice([1, 1, 1, 2]), draw.choice([1, 2, 3]), draw.randrange(900, 1600) * draw.choice([1] * 12 + [5]) / 100)
        for i in range(400)
    ] + [(400, 9, 9, 12.5)]
    routes = defaultdict(list)
    for _, a, b, amount in trips:
        routes[a, b].append(round(amount * 100))
    expected = set()
    for i, a, b, amount in trips:
        costs, cents = sorted(routes[a, b]), round(amount * 100)
        q1, q3 = costs[-(-len(costs) // 4) - 1], costs[-(-3 * len(costs) // 4) - 1]
        if 2 * (cents - q3) > 3 * (q3 - q1) or 2 * (q1 - cents) > 3 * (q3 - q1):
            expected.add((i, a, b, Decimal(cents) / 100, len(costs), Decimal(q1) / 100, Decimal(q3) / 100))
    found = route_fare_outliers(spark.createDataFrame(trips, PRICED))
    assert expected and {tuple(r) for r in found.collect()} == expected


def test_vehicles_match_a_simulated_queue(spark):
    draw, day, minute = random.Random(9), dt.datetime(2024, 3, 9), dt.timedelta(minutes=1)
    trips = []
    for i in range(700):
        start = day + draw.randrange(0, 2000, 5) * minute
        trips.append((i, start, start + draw.choice([5, 5, 20, 400]) * minute, draw.choice([1, 1, 1, 2, 3]), draw.choice([1, 1, 2, 3])))
    events = [(end, 0, i, to) for i, _, end, _, to in trips] + [(start, 1, i, at) for i, start, _, at, _ in trips]
    waiting, expected = defaultdict(deque), {}
    for time, is_pickup, i, zone in sorted(events):
        if not is_pickup:
            waiting[zone].append((i, time))
        elif waiting[zone]:
            last, since = waiting[zone].popleft()
            expected[i] = (last, (time - since) / minute)
        else:
            expected[i] = (None, None)
    schema = f"trip_id bigint, {TIMES}, pu_location_id int, do_location_id int"
    found = vehicle_reuse(spark.createDataFrame(trips, schema)).collect()
    assert len(found) == 700 and {r[0]: (r[1], r[2]) for r in found} == expected
    assert vehicle_reuse(spark.createDataFrame([], schema)).count() == 0
