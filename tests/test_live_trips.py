"""Live trips over made-up segments of a few taxis that arrive in any order."""

import os
import random

from pyspark.sql import functions as F

from farepath.operators.fleet import airport_arrivals
from farepath.operators.revenue import airport_revenue
from farepath.operators.tracks import build_trips, chunk_borders, scan_chunks
from farepath.streaming.trips import LiveTrips, streaming_airport_arrivals
from farepath.tables import stored

HOUR = 3_600_000
FIELDS = "taxi_id int, start_ms bigint, start_lat double, start_lon double, start_occupied boolean, end_ms bigint, end_lat double, end_lon double, end_occupied boolean"


def made_up_rows(rng, taxis=5, hours=240):
    """Segments near the airport with random occupancy, some at equal times and some with values missing."""
    rows = []
    for taxi in range(taxis):
        for _ in range(400):
            start = 1_791_000_000_000 + rng.randrange(hours) * HOUR + rng.randrange(4) * 600_000
            place = [37.6 + rng.random() / 20, -122.4 + rng.random() / 20]
            rows.append((taxi, start, *place, rng.choice([True, False, None]), start + 500_000, place[0] + 0.01, place[1], rng.choice([True, False, None])))
    return rows


def test_late_rows_change_only_what_follows_them(spark, workdir):
    rng = random.Random(3)
    rows = sorted(made_up_rows(rng), key=lambda r: r[1] + rng.choice([0, 0, 0, 0, 10, 30]) * HOUR)
    live = LiveTrips(spark, f"{workdir}/tables", buckets=3)
    cuts = [0, 1300, 1310, 1700, len(rows)]
    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        live.apply_batch(spark.createDataFrame(rows[a:b], FIELDS).withColumn("received_at", F.lit(None).cast("timestamp")), n)
        so_far = build_trips(spark.createDataFrame(rows[:b], FIELDS))
        assert sorted(live.trips().collect()) == sorted(so_far.collect())
        assert sorted(streaming_airport_arrivals(live).collect()) == sorted(airport_arrivals(so_far).collect())
        daily = {r.service_date: round(r.revenue, 6) for r in live.daily_revenue().collect()}
        assert daily == {r.service_date: round(r.revenue, 6) for r in airport_revenue(so_far).collect()}
    # The last but one batch reached back a day or two, and only what followed was rebuilt.
    rebuilt = spark.read.parquet(f"{workdir}/tables/trips/batch=2").count()
    assert 0 < rebuilt < so_far.count() * 0.6


def test_a_batch_stores_one_file_for_each_bucket(spark, workdir):
    live = LiveTrips(spark, f"{workdir}/tables", buckets=3)
    batch = spark.createDataFrame(made_up_rows(random.Random(4), taxis=9), FIELDS).repartition(4)
    live.apply_batch(batch.withColumn("received_at", F.lit(None).cast("timestamp")), 0)
    buckets = [files for folder, _, files in os.walk(f"{live.segments_path}/batch=0") if "bucket=" in folder]
    assert len(buckets) == 3
    assert all(sum(f.endswith(".parquet") for f in files) == 1 for files in buckets)


def test_tracks_in_many_chunks_give_the_same_trips(spark, workdir):
    rows = made_up_rows(random.Random(5), taxis=2)
    live = LiveTrips(spark, f"{workdir}/tables", buckets=2, chunk_rows=30)
    for n, part in enumerate((rows[:500], rows[500:])):
        live.apply_batch(spark.createDataFrame(part, FIELDS), n)
    assert sorted(live.trips().collect()) == sorted(build_trips(spark.createDataFrame(rows, FIELDS)).collect())


def test_segments_cross_one_shuffle_when_borders_are_stored(spark):
    rows = stored(spark.createDataFrame(made_up_rows(random.Random(6)), FIELDS).na.fill(False), "made-up")
    scan = scan_chunks(rows, borders=stored(chunk_borders(rows, 100), "borders"))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
