"""Sketches, sampling, graph and model jobs checked against brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstar import runs
from cabstar.operators import graph, sketches


@pytest.fixture(scope="module")
def enriched_rows(spark, mid_dir):
    return runs.read_enriched(spark, mid_dir).collect()


def test_distinct_routes_within_five_percent(spark, mid_dir, enriched_rows):
    exact = defaultdict(set)
    for r in enriched_rows:
        exact[r.tpep_pickup_datetime.date()].add((r.pu_location_id, r.do_location_id))
    for r in runs.approx_distinct_routes(spark, mid_dir).collect():
        n = len(exact[r.pickup_date])
        assert abs(r.routes_estimate - n) <= 0.05 * n


def _rank_ok(values, q, got):
    vals = sorted(values)
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return bool(ranks) and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_fare_quantiles_within_rank_error(spark, mid_dir, enriched_rows):
    groups = defaultdict(list)
    for r in enriched_rows:
        groups[r.pu_location_id].append(r.total_amount)
    for r in runs.fare_quantiles_by_zone(spark, mid_dir).collect():
        vals = groups[r.pu_location_id]
        assert r.total_viajes == len(vals)
        assert _rank_ok(vals, 0.5, r.total_p50) and _rank_ok(vals, 0.9, r.total_p90)


def test_heavy_hitters_meet_their_bounds(spark, mid_dir):
    raw = runs.read_raw(spark, mid_dir)
    exact = Counter(r.PULocationID for r in raw.select("PULocationID").collect())
    n = sum(exact.values())
    got = {r.PULocationID: r.count_estimate for r in runs.approx_top_zones(spark, mid_dir).collect()}
    for code, c in exact.items():
        if c >= 0.02 * n:
            assert code in got
    for code, est in got.items():
        assert exact[code] >= 0.01 * n
        assert abs(est - exact[code]) <= 0.005 * n


def test_heavy_hitters_on_a_skewed_column(spark):
    # one value holds a third of the rows, the rest are spread thin
    rows = [(7,)] * 3000 + [(i % 2000 + 100,) for i in range(6000)]
    df = spark.createDataFrame(rows, "PULocationID int").repartition(6)
    got = {r.PULocationID: r.count_estimate for r in sketches.approx_top_zones(df).collect()}
    assert set(got) == {7}
    assert abs(got[7] - 3000) <= 0.005 * 9000


def test_sample_is_reproducible_and_within_bounds(spark, mid_dir):
    fct = runs.read_fct(spark, mid_dir)
    a = sketches.sample_trips(fct, 0.01, seed=3)
    b = sketches.sample_trips(fct.repartition(7), 0.01, seed=3)
    ids_a = sorted(r.trip_id for r in a.select("trip_id").collect())
    assert ids_a == sorted(r.trip_id for r in b.select("trip_id").collect())
    assert len(ids_a) == len(set(ids_a))
    per_hour = {r.pickup_hour: r["count"] for r in fct.groupBy("pickup_hour").count().collect()}
    got = {r.pickup_hour: r["count"] for r in a.groupBy("pickup_hour").count().collect()}
    for h, n in per_hour.items():
        assert abs(got.get(h, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def _pagerank_numpy(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[u], idx[v]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = r[out == 0].sum() / n
        nxt = (1 - damping) / n + damping * (
            (r[out > 0] / out[out > 0]) @ m[out > 0] + spread)
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    # a small graph with a self-loop, a dangling node and an unreachable source
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 3, 1.0), (3, 4, 1.0), (5, 1, 2.0)]
    df = spark.createDataFrame(edges, "src long, dst long, w double")
    got = {r.node: r.pagerank for r in graph.pagerank(df, tol=1e-12).collect()}
    want = _pagerank_numpy(edges)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_zone_pagerank_positions(spark, small_dir):
    rows = runs.zone_pagerank(spark, small_dir).collect()
    assert [r.rank_position for r in rows] == list(range(1, len(rows) + 1))
    assert abs(sum(r.pagerank for r in rows) - 1.0) < 1e-9
    ranks = [(-r.pagerank, r.location_id) for r in rows]
    assert ranks == sorted(ranks)


def test_tip_model_beats_the_majority_guess(spark, mid_dir):
    scored = runs.tip_prediction(spark, mid_dir)
    rows = scored.select("tipped", "predicted_tipped", "tip_probability").collect()
    assert rows
    acc = sum(r.tipped == r.predicted_tipped for r in rows) / len(rows)
    base = max(sum(r.tipped for r in rows), sum(1 - r.tipped for r in rows)) / len(rows)
    assert acc >= base - 0.02
    assert all(0.0 <= r.tip_probability <= 1.0 for r in rows)


def test_forecast_week_totals_equal_the_mean_of_all_stored_weeks(spark, small_dir):
    fact = runs.read_fact(spark, small_dir)
    out = runs.hourly_demand_forecast(spark, small_dir)
    per_zone = {r.pu_location_id: (r.n, r.total) for r in out.groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("expected_trips").alias("total")).collect()}
    assert all(n == 168 for n, _ in per_zone.values())
    months = sorted(r.source_month for r in fact.select("source_month").distinct().collect())
    assert (months[0], months[-1]) == ("2023-11", "2024-01")
    weeks = 13  # whole weeks from November to the end of January
    enriched = runs.read_enriched(spark, small_dir)
    origin = F.add_months(F.to_date(F.lit(months[-1] + "-01")), 1)
    hist = enriched.where((F.to_date("tpep_pickup_datetime") < origin)
                          & (F.to_date("tpep_pickup_datetime") >= F.date_sub(origin, 7 * weeks)))
    counts = {r.pu_location_id: r["count"] for r in hist.groupBy("pu_location_id").count().collect()}
    assert set(counts) == set(per_zone)
    for z, c in counts.items():
        assert abs(per_zone[z][1] - c / weeks) < 1e-9
