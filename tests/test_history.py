"""Zone versions over a few invented zones."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from cabstar.plans.history import labels_at_pickup, update_zone_history
from cabstar.plans.warehouse import Warehouse

ZONES = "location_id int, borough string, zone string, service_zone string"


def test_changed_labels_add_one_version(spark, tmp_path):
    stored = [(1, "A", "Airport", None), (2, "B", "Old", "s"), (3, "B", "Gone", "s"), (4, "C", "Twice", "s")]
    lookup = [(1, "A", "Airport", None), (2, "B", "New", "s"), (4, "C", "Other", "s"), (4, "C", "Twice", "s"),
              (5, None, None, None), (6, "Z", "b", None), (6, "Y", "b", "s"), (6, "A", None, "s")]
    wh = Warehouse.adopt(spark, str(tmp_path), f"zones_{uuid.uuid4().hex[:8]}", None, spark.createDataFrame(stored, ZONES))
    new, day = spark.createDataFrame(lookup, ZONES), dt.date(2024, 3, 1)
    expected = {
        (*stored[0], None, None, True), (*stored[1], None, day, False), (2, "B", "New", "s", day, None, True),
        (*stored[2], None, None, True), (*stored[3], None, None, True),
        (5, None, None, None, day, None, True), (6, "Y", "b", "s", day, None, True),
    }
    for _ in range(2):
        rows = [tuple(r) for r in update_zone_history(wh, new, "2024-03-01").collect()]
        assert len(rows) == len(expected) and set(rows) == expected
    with pytest.raises(ValueError):
        update_zone_history(wh, spark.createDataFrame([(1, "A", "Port", None)], ZONES), "2024-02-01")


def test_trips_get_the_labels_of_their_time(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    versions = [(1, "B", "first", None, dt.date(2024, 1, 5)), (1, None, "second", None, dt.date(2024, 1, 9)),
                (2, "C", None, None, None), (2, "C", "new", None, dt.date(2024, 1, 9))]
    trips = [(1, day(2), 1, 2), (2, day(8, 23), 1, 1), (3, day(9), 1, 2), (4, day(20), 2, 1), (5, None, 1, 1), (6, day(9), 1, 3),
             (7, day(9), None, 1)]
    found = labels_at_pickup(
        spark.createDataFrame(trips, "trip_id int, tpep_pickup_datetime timestamp_ntz, pu_location_id int, do_location_id int"),
        spark.createDataFrame(versions, ZONES + ", valid_from date"))
    assert sorted(map(tuple, found.collect())) == [
        (1, "first", "B", None, "C"), (2, "first", "B", "first", "B"), (3, "second", None, "new", "C"), (4, "new", "C", "second", None)]
