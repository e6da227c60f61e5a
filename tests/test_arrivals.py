"""Arrival order of feed lines, restated revenue, dwell times, detours and speeds, against plain-Python versions."""

import datetime as dt
import os
from collections import defaultdict
from statistics import median
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from farepath import jobs
from farepath.operators import ranks, revenue, trips
from farepath.schemas import GPS_SEGMENTS
from farepath.sources import arrivals
from farepath.tables import read_table

LA = ZoneInfo("America/Los_Angeles")
AIRPORT = (37.62131, -122.37896)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def data(spark, folder):
    g = read_table(spark, folder, "gps_segments")
    return g, [r.asDict() for r in g.withColumn("received_ms", F.unix_millis("received_at")).collect()]


def date_of(ms):
    return dt.datetime.fromtimestamp(ms / 1000, LA).date()


def plain_arrivals(lines, deliveries):
    own = defaultdict(list)
    for d in deliveries:
        if d.received_at is not None:
            own[d.file_name].append((d.received_at, d.delivery_id, d.first_line, d.last_line))
    out = []
    for r in lines:
        by = min(((at, i) for at, i, first, last in own[r.file_name] if first <= r.line_no <= last), default=None)
        order = (0, *by, r.line_no, r.file_name.encode()) if by else (1, r.file_name.encode(), r.line_no)
        out.append((order, r.file_name, r.line_no, r.value, by and by[0]))
    return [(*r[1:], n) for n, r in enumerate(sorted(out, key=lambda r: r[0]), 1)]


def test_lines_are_numbered_as_they_arrived(spark, folder, workdir):
    lines, deliveries = (read_table(spark, folder, t) for t in ("segment_lines", "feed_deliveries"))
    want = plain_arrivals(lines.collect(), deliveries.collect())
    found = jobs.segment_lines_with_arrival(spark, folder).orderBy("arrival_no").select("file_name", "line_no", "value", "received_at", "arrival_no")
    got = [tuple(r) for r in found.collect()]
    # Copies of a line are numbered in any order.
    assert [r[4] for r in got] == [r[4] for r in want]
    assert [r[:4] for r in got] == [r[:4] for r in want]


def test_a_stream_replays_lines_in_order(spark, folder, workdir):
    arrivals.store_arrivals(*(read_table(spark, folder, t) for t in ("segment_lines", "feed_deliveries")), f"{workdir}/lines", files=5)
    spans = []
    query = arrivals.stream_arrivals(spark, f"{workdir}/lines").writeStream.foreachBatch(
        lambda batch, _: spans.append(batch.agg(F.min("arrival_no"), F.max("arrival_no")).first())).trigger(availableNow=True).start()
    query.awaitTermination()
    spans = [tuple(s) for s in spans if s[0] is not None]
    assert len(spans) > 1 and spans[0][0] == 1
    assert all(later[0] == earlier[1] + 1 for earlier, later in zip(spans, spans[1:]))


def test_a_line_sent_again_and_again_keeps_its_first_arrival(spark):
    at = dt.datetime(2026, 1, 1)
    log = [(i, "a", first, last, at + dt.timedelta(seconds=100 - i)) for i in range(50) for first, last in ((1, 200), (70, 60 + i))]
    log += [(999, "a", 1, 1, None), (1000, "b", 1, 5, at)]
    deliveries = spark.createDataFrame([(n, *r[1:]) for n, r in enumerate(log)], "delivery_id bigint, file_name string, first_line bigint, last_line bigint, received_at timestamp")
    lines = spark.createDataFrame([("a", i, "x") for i in (1, 64, 128, 200, 201)], "file_name string, line_no bigint, value string")
    found = {r.line_no: r.delivery_id for r in arrivals.with_arrival(lines, deliveries).collect()}
    assert found == {1: 98, 64: 98, 128: 98, 200: 98, 201: None}


def test_a_clock_far_ahead_ends_a_trip_in_every_report(spark):
    # Made-up rows: a pickup at the airport, and a dropoff whose clock is decades ahead.
    start = int(dt.datetime(2026, 5, 4, 12, tzinfo=LA).timestamp() * 1000)
    lat, lon = AIRPORT
    late = 1 << 62
    rows = [(1, start, lat, lon, False, start + 60_000, lat, lon, True), (1, late, lat, lon, True, late + 60_000, lat, lon, False)]
    g = spark.createDataFrame([(*r, dt.datetime(2026, 5, 4, 20)) for r in rows], GPS_SEGMENTS)
    assert [tuple(r) for r in revenue.revenue_restatements(g).collect()] == [(dt.date(2026, 5, 4), 3.5, 3.5)]


def test_places_match_at_longitudes_beyond_the_usual_range(spark):
    t = spark.createDataFrame([(1, 1, [(AIRPORT[0], AIRPORT[1] - 360)])], "taxi_id int, trip_seq int, stops array<struct<lat double, lon double>>")
    places = spark.createDataFrame([(7, *AIRPORT, 1.0)], "place_id bigint, lat double, lon double, radius_km double")
    assert [r.place_id for r in trips.trips_near_places(t, places).collect()] == [7]


def test_the_median_of_a_group_that_many_tasks_hold(spark):
    values = [(i % 50 == 0, float(i * 7919 % 1000)) for i in range(4_000)] + [(True, None)]
    df = spark.createDataFrame(values, "k boolean, v double").repartition(5)
    found = {r.k: (r.m, r.n) for r in ranks.group_medians(df, ("k",), "v", "m", "n").collect()}
    assert found == {k: (median(own), len(own)) for k in (True, False) for own in [[v for b, v in values if b == k and v is not None]]}


def test_stretches_follow_each_other(spark, workdir):
    rows = spark.range(2000).select("id", F.timestamp_millis(F.pmod(F.col("id") * 7919, F.lit(2000)) * 60_000).alias("at"))
    rows = rows.union(spark.createDataFrame([(2000, None)], "id bigint, at timestamp"))
    arrivals.store_stretches(rows, f"{workdir}/rows", "at", files=5)
    names = sorted((n for n in os.listdir(f"{workdir}/rows") if n.endswith(".parquet")), key=lambda n: os.path.getmtime(f"{workdir}/rows/{n}"))
    found = [spark.read.parquet(f"{workdir}/rows/{n}").agg(F.count("id"), F.min("at"), F.max("at")).first() for n in names]
    assert len(found) == 5 and sum(f[0] for f in found) == 2001
    assert all(300 < f[0] < 500 for f in found)
    assert all(a[2] < b[1] for a, b in zip(found, found[1:]))
