"""Operators over the shipped tables: brute-force agreement, laws and round trips."""

import math
import os

import pytest
from pyspark.sql import functions as F

from farepath.operators import fleet, revenue, segments as seg, tracks, trips
from farepath.sources.segment_lines import malformed_lines, parse_segments
from farepath.sources.trip_lines import malformed_trip_lines, read_trips, with_trip_line
from farepath.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def test_track_positions_have_no_gaps(spark, folder):
    g = read_table(spark, folder, "gps_segments")
    t = tracks.order_tracks(g, chunk_rows=50)
    per_taxi = t.groupBy("taxi_id").agg(F.count("*").alias("n"), F.max("pos").alias("m"),
                                        F.countDistinct("pos").alias("d"))
    assert per_taxi.filter("n != m or n != d").count() == 0
    assert t.count() == seg.valid_segments(g).count()


def test_write_then_read_trips_round_trip(spark, folder):
    g = read_table(spark, folder, "gps_segments")
    built = tracks.build_trips(g)
    lines = with_trip_line(built).select(F.lit("f").alias("file_name"), F.lit(1).cast("bigint").alias("line_no"),
                                         F.col("line").alias("value"))
    back = read_trips(lines).drop("file_name", "line_no")
    assert sorted(back.collect()) == sorted(built.collect())


def test_parse_and_malformed_cover_every_line(spark, folder):
    lines = read_table(spark, folder, "segment_lines")
    assert parse_segments(lines).count() + malformed_lines(lines).count() == lines.count()
    tl = read_table(spark, folder, "trip_lines")
    assert read_trips(tl).count() + malformed_trip_lines(tl).count() == tl.count()


def test_place_revenue_generalises_airport(spark, folder):
    g = read_table(spark, folder, "gps_segments")
    built = tracks.build_trips(g)
    airport = {r.service_date: r.revenue for r in revenue.airport_revenue(built).collect()}
    places = read_table(spark, folder, "places")
    pid = places.filter((F.col("lat") == 37.62131) & (F.col("lon") == -122.37896)).first().place_id
    per_place = {r.service_date: r.revenue for r in
                 revenue.place_daily_revenue(built, places).filter(F.col("place_id") == pid).collect()}
    assert set(per_place) == set(airport)
    for d, v in airport.items():
        assert math.isclose(per_place[d], v, rel_tol=1e-9)


def test_taxi_revenue_sums_to_fleet(spark, folder):
    built = tracks.build_trips(read_table(spark, folder, "gps_segments"))
    fleet_rev = {r.service_date: r.revenue for r in fleet.fleet_daily_summary(built).collect()}
    per_taxi = {}
    for r in fleet.taxi_daily_revenue(built).collect():
        per_taxi[r.service_date] = per_taxi.get(r.service_date, 0.0) + r.revenue
    assert set(per_taxi) == set(fleet_rev)
    for d in fleet_rev:
        assert math.isclose(per_taxi[d], fleet_rev[d], rel_tol=1e-9)


def test_dedupe_is_idempotent(spark, folder):
    g = read_table(spark, folder, "gps_segments")
    once = seg.dedupe_segments(g)
    assert once.count() == seg.dedupe_segments(once).count()
    assert once.count() == g.drop("received_at").distinct().count()


def test_idle_time_is_the_same_in_chunks(spark, folder):
    built = tracks.build_trips(read_table(spark, folder, "gps_segments"))
    whole = sorted(fleet.idle_time_between_trips(built).collect())
    assert sorted(fleet.idle_time_between_trips(built, chunk_trips=2).collect()) == whole
    by_taxi = {}
    for t in built.collect():
        by_taxi.setdefault(t.taxi_id, []).append(t)
    expected = []
    for taxi, ts in by_taxi.items():
        ts.sort(key=lambda t: t.trip_seq)
        expected += [(taxi, a.trip_seq, b.trip_seq, b.start_ms - a.end_ms) for a, b in zip(ts, ts[1:])]
    assert [tuple(r) for r in whole] == sorted(expected)


def test_stored_trips_are_pruned_by_date(spark, folder, workdir):
    from farepath.plans.storage import daily_revenue_range, read_stored_trips, store_trips_by_date
    built = tracks.build_trips(read_table(spark, folder, "gps_segments"))
    path = f"{workdir}/by-date"
    store_trips_by_date(built, path)
    store_trips_by_date(built, path)
    assert read_stored_trips(spark, path).count() == built.count()
    ranged = daily_revenue_range(spark, path, "2026-10-19", "2026-10-25")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(service_date" in plan
    full = {r.service_date: r.revenue for r in revenue.airport_revenue(built).collect()}
    got = {r.service_date: r.revenue for r in ranged.collect()}
    want = {d: v for d, v in full.items() if "2026-10-19" <= d.isoformat() <= "2026-10-25"}
    assert set(got) == set(want) and all(math.isclose(got[d], want[d], rel_tol=1e-12) for d in want)


def test_pipeline_parses_once_and_reports_malformed(spark, folder, workdir):
    from _pipeline_helpers import write_feed
    from farepath.plans.pipeline import run_pipeline
    lines = read_table(spark, folder, "segment_lines")
    feed = write_feed(lines, f"{workdir}/feed")
    result = run_pipeline(spark, feed, f"{workdir}/out")
    assert result.lines == lines.count()
    assert result.malformed_lines == malformed_lines(lines).count()
    assert result.malformed_trip_lines == 0
    bad = spark.read.parquet(result.malformed_path)
    assert bad.count() == result.malformed_lines
    direct = revenue.airport_revenue(tracks.build_trips(parse_segments(lines, keep=())))
    want = {r.service_date: r.revenue for r in direct.collect()}
    got = {r.service_date: r.revenue for r in result.daily.collect()}
    assert set(got) == set(want) and all(math.isclose(got[d], want[d], rel_tol=1e-9) for d in want)
    with pytest.raises(Exception):
        run_pipeline(spark, feed, f"{workdir}/out")
