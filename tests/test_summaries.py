"""Figures of month spans from summaries, against the trips themselves. All trips are made up."""

from __future__ import annotations

import random
import uuid

from pyspark.sql import functions as F

from cabstar.plans import summaries
from cabstar.plans.warehouse import Warehouse
from cabstar.schemas import FACT_TRIP_SCHEMA


def test_spans_keep_to_their_error_bounds(spark):
    draw = random.Random(6)
    trips = [(m, draw.randint(1, 200), draw.randint(1, 200), draw.lognormvariate(3, 1))
             for m, n in (("2023-11", 9000), ("2023-12", 400), ("2024-01", 6000)) for _ in range(n)]
    rows = spark.createDataFrame(trips, "source_month string, pu_location_id int, do_location_id int, total_amount double")
    found = summaries.span_figures(summaries.month_summaries(rows)).collect()
    assert len(found) == 6
    for first, last, total, routes, *quantiles in found:
        span = [t for t in trips if first <= t[0] <= last]
        assert total == len(span)
        exact = len({t[1:3] for t in span})
        assert abs(routes - exact) <= 0.05 * exact
        amounts = sorted(t[3] for t in span)
        for q, value in zip((0.5, 0.9), quantiles, strict=True):
            assert abs(amounts.index(value) + 1 - q * total) <= 0.01 * total + 1


def test_a_replaced_month_renews_its_own_summary(spark, tmp_path):
    def fact(month, distances):
        given = {"source_month": month, "vendor_id": 1, "ratecode_id": 1, "payment_type": 1, "pu_location_id": 1, "do_location_id": 1}
        row = lambda d: spark.range(1).select(*[
            (F.lit(given.get(f.name, 1.0 if f.dataType.typeName() == "double" else None)) if f.name != "trip_distance" else F.lit(d))
            .cast(f.dataType).alias(f.name) for f in FACT_TRIP_SCHEMA])
        out = row(distances[0])
        for d in distances[1:]:
            out = out.unionByName(row(d))
        return out.withColumns({"tpep_pickup_datetime": F.expr("timestamp_ntz'2024-01-05 10:00:00'"),
                                "tpep_dropoff_datetime": F.expr("timestamp_ntz'2024-01-05 10:09:00'")})

    zones = spark.createDataFrame([(1, "A", "Alpha", None)], "location_id int, borough string, zone string, service_zone string")
    wh = Warehouse.adopt(spark, str(tmp_path), f"s_{uuid.uuid4().hex[:8]}", None, zones)
    wh.append("fact_trip", fact("2024-01", [1.0, 2.0]).unionByName(fact("2024-02", [1.0, 0.0])))
    counts = lambda df: {r.source_month: r.total_viajes for r in df.collect()}
    assert counts(summaries.summarize_months(wh)) == {"2024-01": 2, "2024-02": 1}
    wh.replace_month("fact_trip", "2024-01", fact("2024-01", [3.0]))
    wh.replace_month("fact_trip", "2024-02", fact("2024-02", [3.0, 4.0, 5.0]))
    assert counts(summaries.summarize_months(wh, ["2024-02"])) == {"2024-01": 2, "2024-02": 3}
    assert counts(summaries.summarize_months(wh, ["2024-01"])) == {"2024-01": 1, "2024-02": 3}
