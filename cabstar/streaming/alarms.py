"""Alarms for zones whose hourly pickups leave the range of past weeks.

Trips are counted per zone and hour in the task that reads them, so a busy
zone's trips are never gathered; only its hourly counts are. Each zone then
keeps the counts of the last four weeks as keyed stream state. A timer judges
its hours as the stream's clock passes them, also when no trip arrives, and the
state of a zone without trips in four weeks is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime
from math import sqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

WEEK, WEEKS = 7 * 24, 4
SPAN = WEEK * WEEKS
HOUR_MS = 3_600_000
#: How far from the expected count an hour may be, in its estimated standard deviations.
DEVIATIONS = 3

ALARMS = "pu_location_id int, hour_start timestamp_ntz, trips bigint, expected double, kind string"
_FOUND = "pu_location_id int, hour bigint, trips bigint, expected double, kind string"
_STATE = "hours array<bigint>, counts array<bigint>, next_hour bigint"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _hour_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by(["pu_location_id", "hour"]).aggregate([([], "count_all")])
        counts = counts.select(["pu_location_id", "hour", "count_all"]).rename_columns(["pu_location_id", "hour", "n"])
        yield from counts.to_batches()


def _judge(first_hour: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """A function that judges a zone's hours up to the stream's clock; hours are numbered from 1970."""

    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        counts, hour = {}, None
        if state.exists:
            hours, numbers, hour = state.get
            counts = dict(zip(hours, numbers, strict=True))
        for batch in batches:
            for at, n in zip(batch["hour"].tolist(), batch["n"].tolist(), strict=True):
                counts[at] = counts.get(at, 0) + n
        if hour is None:  # hours before a zone's first trip have and expect none
            hour = max(first_hour + SPAN, min(counts))
        clock, found = state.getCurrentWatermarkMs() // HOUR_MS, []
        while hour <= clock:
            trips = counts.get(hour, 0)
            expected = sum(counts.get(hour - WEEK * i, 0) for i in range(1, WEEKS + 1)) / WEEKS
            if abs(trips - expected) > DEVIATIONS * sqrt(expected + 1):
                found.append((key[0], hour, trips, expected, "high" if trips > expected else "low"))
            hour += 1
        counts = {at: n for at, n in counts.items() if at >= hour - SPAN}
        if counts:
            state.update((list(counts), list(counts.values()), hour))
            state.setTimeoutTimestamp(hour * HOUR_MS)
        else:
            state.remove()
        if found:
            yield pd.DataFrame(found, columns=["pu_location_id", "hour", "trips", "expected", "kind"])

    return judge


def demand_alarms(trips: DataFrame, first_pickup: datetime, output: str, checkpoint: str) -> DataFrame:
    """Takes up the trips that have landed since the last run and returns all alarms so far.

    An hour of a zone raises an alarm if its pickups differ from the mean of the
    same hour in the four weeks before by more than three times the root of that
    mean plus one. Hours are judged from four weeks after ``first_pickup``, the
    earliest of the feed, to the latest pickup that has landed. ``trips`` is a
    stream with pu_location_id and tpep_pickup_datetime whose days land whole and
    in order; any number of days may land between two runs. A trip of an hour
    already judged is dropped. Trips without a zone or a pickup time count nowhere.
    Counts, timers and progress are kept in ``checkpoint``; alarms are appended to
    ``output`` exactly once.
    """
    hour = F.expr(f"timestampdiff(HOUR, {_EPOCH}, date_trunc('HOUR', tpep_pickup_datetime))")
    counts = (
        trips.select("pu_location_id", hour.alias("hour")).dropna()
        .mapInArrow(_hour_counts, "pu_location_id int, hour bigint, n bigint")
        # a second into the hour, so that the clock passes the timer set at its start
        .withColumn("event", F.timestamp_seconds(F.col("hour") * 3600 + 1)).withWatermark("event", "0 seconds")
    )
    first_hour = int((first_pickup - datetime(1970, 1, 1)).total_seconds() // 3600)
    alarms = counts.groupBy("pu_location_id").applyInPandasWithState(
        _judge(first_hour), _FOUND, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    start = F.expr(f"timestampadd(HOUR, cast(hour as int), {_EPOCH})")
    query = (
        alarms.select("pu_location_id", start.alias("hour_start"), "trips", "expected", "kind")
        .writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return trips.sparkSession.read.schema(ALARMS).parquet(output)
