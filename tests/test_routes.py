"""Fastest routes against trying every zone in between, over invented trips."""

from __future__ import annotations

import random
from collections import defaultdict

from cabstar.operators.routes import fastest_routes

SCHEMA = "pu_location_id int, do_location_id int, trip_duration double"


def test_routes_are_the_fastest(spark):
    draw = random.Random(12)
    # 1 to 9 form a one-way chain with some short cuts, 20 and 21 stand apart
    trips = [(i, i + 1, float(draw.randint(1, 9))) for i in range(1, 9) for _ in range(3)]
    trips += [(draw.randint(1, 9), draw.randint(1, 9), float(draw.randint(5, 60))) for _ in range(12)] + [(20, 21, 4.0), (21, 21, 1.0)]
    times = defaultdict(list)
    for a, b, minutes in trips:
        times[a, b].append(minutes)
    legs = {ends: sum(t) / len(t) for ends, t in times.items() if ends[0] != ends[1]}
    best, zones = dict(legs), sorted({z for ends in legs for z in ends})
    for k in zones:
        for i in zones:
            for j in zones:
                if i != j and (i, k) in best and (k, j) in best:
                    best[i, j] = min(best.get((i, j), 1e9), best[i, k] + best[k, j])
    found = fastest_routes(spark.createDataFrame(trips, SCHEMA)).collect()
    assert {(r[0], r[1]) for r in found} == set(best) and len(found) == len(best)
    for start, end, minutes, direct, route in found:
        assert abs(minutes - best[start, end]) < 1e-9 and direct == legs.get((start, end))
        assert (route[0], route[-1]) == (start, end)
        assert abs(sum(legs[leg] for leg in zip(route, route[1:])) - minutes) < 1e-9
    assert fastest_routes(spark.createDataFrame([], SCHEMA)).count() == 0
