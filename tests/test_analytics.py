"""Approximations against exact answers, the zone ranking against a direct solve, models against baselines."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from farepath.operators import approx, fleet, models, tracks, zones
from farepath.operators.revenue import airport_revenue
from farepath.operators.segments import PICKUP, transition, valid_segments
from farepath.functions.geo import grid_cell
from farepath.functions.localtime import local_date
from farepath.sources.trip_lines import read_trips
from farepath.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def built(spark, folder):
    return tracks.build_trips(read_table(spark, folder, "gps_segments")).cache()


def test_zone_rank_solves_the_walk(built):
    ranks = {(r.lat_cell, r.lon_cell): r.rank for r in zones.zone_transition_rank(built).collect()}
    edges = zones.trip_edges(built).collect()
    nodes = sorted({(e.src_lat, e.src_lon) for e in edges} | {(e.dst_lat, e.dst_lon) for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for e in edges:
        m[idx[(e.dst_lat, e.dst_lon)], idx[(e.src_lat, e.src_lon)]] += e.w
    out = m.sum(axis=0)
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    r = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    assert set(ranks) == set(nodes)
    assert math.isclose(sum(ranks.values()), 1.0, abs_tol=1e-9)
    for node, i in idx.items():
        assert math.isclose(ranks[node], r[i], rel_tol=1e-6, abs_tol=1e-12)


def test_distinct_taxis_within_five_percent(spark, folder):
    g = read_table(spark, folder, "gps_segments")
    v = valid_segments(g)
    exact = {r.d: (r.n, r.k) for r in v.groupBy(local_date(F.col("start_ms")).alias("d"))
             .agg(F.count("*").alias("n"), F.countDistinct("taxi_id").alias("k")).collect()}
    got = {r.local_date: r for r in approx.approx_distinct_taxis_per_day(g).collect()}
    assert set(got) == set(exact)
    for d, (n, k) in exact.items():
        assert got[d].segments == n and abs(got[d].taxis - k) <= 0.05 * k and got[d].taxis >= 1


def test_quantiles_rank_error(built):
    dist = {}
    for r in fleet.priced_trips(built).select("service_date", "distance_km").collect():
        dist.setdefault(r.service_date, []).append(r.distance_km)
    for r in approx.approx_trip_distance_quantiles(built).collect():
        values = sorted(dist[r.service_date])
        n = len(values)
        for q, v in ((0.5, r.p50_km), (0.9, r.p90_km)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitter_cells(spark, folder):
    v = valid_segments(read_table(spark, folder, "gps_segments")).filter(transition() == PICKUP)
    n = v.count()
    exact = {(r.a, r.b): r.c for r in v.groupBy(grid_cell(F.col("end_lat")).alias("a"), grid_cell(F.col("end_lon")).alias("b"))
             .agg(F.count("*").alias("c")).collect()}
    got = {(r.lat_cell, r.lon_cell): r.pickups for r in approx.approx_top_pickup_cells(
        read_table(spark, folder, "gps_segments")).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_sampled_revenue_is_near_the_total(spark, folder):
    trips = read_trips(read_table(spark, folder, "trip_lines"))
    est = approx.approx_daily_airport_revenue(trips, fraction=0.5).agg(
        F.sum("revenue"), F.sqrt(F.sum(F.col("std_error") * F.col("std_error")))).first()
    exact = airport_revenue(trips).agg(F.sum("revenue")).first()[0]
    assert abs(est[0] - exact) <= 4 * est[1]


def test_duration_model_beats_the_mean(built):
    scored = models.trip_duration_model(built).agg(F.avg("abs_error_ms"), F.avg("baseline_error_ms")).first()
    assert scored[0] < scored[1]


def test_imputation_accuracy_on_known_flags(spark, folder):
    g = read_table(spark, folder, "gps_segments").filter(F.col("start_occupied").isNotNull() & F.col("end_occupied").isNotNull())
    held = g.withColumn("_h", models.holdout_flag(("taxi_id", "start_ms", "end_ms"), 0.1))
    masked = held.withColumn("start_occupied", F.when(F.col("_h"), F.lit(None).cast("boolean")).otherwise(F.col("start_occupied")))
    truth = held.filter("_h").select("taxi_id", "start_ms", "end_ms", F.col("start_occupied").alias("truth"))
    got = models.occupancy_imputation(masked.drop("_h")).filter("start_imputed")
    j = got.join(truth, ["taxi_id", "start_ms", "end_ms"])
    acc = j.agg(F.avg((F.col("start_occupied") == F.col("truth")).cast("double"))).first()[0]
    majority = truth.agg(F.avg(F.col("truth").cast("double"))).first()[0]
    assert acc > max(majority, 1 - majority)


def test_outliers_flag_sign_flips(spark):
    # A made-up two-segment track whose second fix has its longitude sign flipped.
    rows = [(1, 0, 37.7, -122.4, True, 60000, 37.701, -122.4, True),
            (1, 60000, 37.701, -122.4, True, 120000, 37.702, 122.4, True)]
    df = spark.createDataFrame(rows, "taxi_id int, start_ms bigint, start_lat double, start_lon double, "
                                     "start_occupied boolean, end_ms bigint, end_lat double, end_lon double, "
                                     "end_occupied boolean")
    kinds = {r.pos: r.kind for r in models.gps_outlier_detection(df).collect()}
    assert kinds[2] == "sign_flip" and kinds[1] != "sign_flip"


def test_clusters_cover_all_pickups(built):
    c = models.pickup_clusters(built, k=4).collect()
    assert len(c) == 4
    assert sum(r.pickups for r in c) == built.count()


def test_forecast_is_for_the_next_day(built):
    f = models.demand_forecast(built)
    last = fleet.priced_trips(built).agg(F.max("service_date")).first()[0]
    assert {r.forecast_date for r in f.select("forecast_date").distinct().collect()} == {last + __import__("datetime").timedelta(days=1)}


def test_neighbour_flags_cross_bucket_edges(spark):
    minute = 60_000
    rows = [(taxi, m * minute, (m + 1) * minute, flag, flag) for taxi, m, flag in
            [(1, 8, True), (1, 9, False), (1, 10, None), (1, 21, True), (1, 29, True), (2, 11, True), (None, 9, True), (None, 10, False)]]
    segments = spark.createDataFrame(rows, "taxi_id int, start_ms bigint, end_ms bigint, start_occupied boolean, end_occupied boolean").selectExpr(
        "*", *[f"37.0D AS {c}" for c in ("start_lat", "start_lon", "end_lat", "end_lon")])
    got = {(r.taxi_id, r.start_ms // minute): (r.prev_end_flag, r.next_start_flag) for r in models._segment_context(segments).collect()}
    assert got == {(1, 8): (-1, 0), (1, 9): (1, -1), (1, 10): (0, -1), (1, 21): (-1, 1), (1, 29): (1, -1), (2, 11): (-1, -1),
                   (None, 9): (-1, 0), (None, 10): (1, -1)}


def test_neighbours_are_looked_up_once_for_all_training_steps(spark):
    fields = "taxi_id int, start_ms bigint, start_lat double, start_lon double, start_occupied boolean, end_ms bigint, end_lat double, end_lon double, end_occupied boolean"
    context = models._segment_context(spark.createDataFrame([(1, 0, 37.7, -122.4, True, 1000, 37.7, -122.4, None)], fields))
    assert context.count() == 1
    assert "Exchange" not in context._jdf.queryExecution().executedPlan().toString()
