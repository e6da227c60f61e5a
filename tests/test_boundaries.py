"""Thresholds, NaN, daylight saving and lenient parsing at their edges."""

import math

import pytest
from pyspark.sql import functions as F

from farepath.functions.geo import haversine_km
from farepath.functions.parsing import lenient_double, lenient_int, local_text_to_epoch_ms
from farepath.operators.segments import filter_bounds, filter_duration, with_segment_speed
from farepath.operators.trips import fare, filter_trips_near, path_length_km
from farepath.sources.trip_lines import malformed_trip_lines, read_trips


def one(spark, col, value, schema="string"):
    return spark.createDataFrame([(value,)], f"v {schema}").select(col(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text", [" 7", "7.5", "2147483648", "﻿7", "", None, "x"])
def test_bad_ids_are_zero(spark, text):
    assert one(spark, lenient_int, text) == 0


@pytest.mark.parametrize("text,expected", [("+5", 5), ("-12", -12), ("0007", 7), ("2147483647", 2147483647)])
def test_good_ids(spark, text, expected):
    assert one(spark, lenient_int, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("37.5", 37.5), (" 37.7", 37.7), ("-1e3", -1000.0), (".5", 0.5), ("5.", 5.0),
    ("Infinity", math.inf), ("-Infinity", -math.inf), ("null", 0.0), ("-", 0.0), ("0x1F", 0.0),
    ("1.5d", 0.0), ("", 0.0), (None, 0.0)])
def test_doubles(spark, text, expected):
    assert one(spark, lenient_double, text) == expected


def test_nan_text(spark):
    assert math.isnan(one(spark, lenient_double, "NaN"))
    assert math.isnan(one(spark, lenient_double, "-NaN"))


@pytest.mark.parametrize("text,expected", [
    ("2010-03-01 04:02:28", 1267444948000),
    ("2010-3-1 4:2:28", 1267444948000),
    ("2010-03-01 04:02:28.5", 1267444948000),
    ("2010-02-29 04:02:28", 1267444948000),
    ("2010-11-07 01:30:00", 1289122200000),
    ("2010-03-14 02:30:00", 1268562600000),
    ("2010-02-28 28:02:28", 1267444948000),
    ("2009-14-01 04:02:28", 1267444948000 - 28 * 86_400_000),
    ('"2010-03-01 04:02:28"', 0), ("NULL", 0), ("", 0), (None, 0)])
def test_local_times(spark, text, expected):
    assert one(spark, local_text_to_epoch_ms, text) == expected


def test_local_times_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        assert one(spark, local_text_to_epoch_ms, "2010-11-07 01:30:00") == 1289122200000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def seg(spark, rows):
    # Rows are made up for the tests: positions and times only probe the thresholds.
    return spark.createDataFrame(rows, "taxi_id int, start_ms bigint, start_lat double, start_lon double, "
                                       "start_occupied boolean, end_ms bigint, end_lat double, end_lon double, "
                                       "end_occupied boolean")


def test_bounds(spark):
    rows = [(1, 0, 30.0, -120.0, True, 1, 37.0, -120.0, True),
            (2, 0, 37.0, -100.0, True, 1, 37.0, -120.0, True),
            (3, 0, float("nan"), -120.0, True, 1, 37.0, -120.0, True),
            (4, 0, 95.0, -200.0, True, 1, 95.0, -200.0, True),
            (5, 0, 37.0, float("-inf"), True, 1, 37.0, -120.0, True),
            (6, 0, None, -120.0, True, 1, 37.0, -120.0, True)]
    assert sorted(r.taxi_id for r in filter_bounds(seg(spark, rows)).collect()) == [4, 5]


def test_duration(spark):
    rows = [(i, 0, 37.0, -120.0, True, d, 37.0, -120.0, True)
            for i, d in enumerate([3_600_000, 3_599_000, 0, -30_000])]
    rows.append((9, None, 37.0, -120.0, True, 1267444948000, 37.0, -120.0, True))
    rows.append((10, 5, 37.0, -120.0, True, None, 37.0, -120.0, True))
    assert sorted(r.taxi_id for r in filter_duration(seg(spark, rows)).collect()) == [1, 2, 3, 10]


def test_zero_duration_speeds(spark):
    rows = [(1, 0, 37.0, -120.0, True, 0, 37.1, -120.0, True), (2, 0, 37.0, -120.0, True, 0, 37.0, -120.0, True)]
    got = {r.taxi_id: r.speed_kmh for r in with_segment_speed(seg(spark, rows)).collect()}
    assert got[1] == math.inf and math.isnan(got[2])


def test_haversine_known_distance(spark):
    df = spark.range(1).select(haversine_km(F.lit(37.62131), F.lit(-122.37896), F.lit(37.7749), F.lit(-122.4194)).alias("d"))
    assert math.isclose(df.first().d, 17.445141, abs_tol=1e-6)


def trips_of(spark, stops):
    return spark.createDataFrame([(1, 1, 0, 0, len(stops), [{"lat": a, "lon": b} for a, b in stops])],
                                 "taxi_id int, trip_seq int, start_ms bigint, end_ms bigint, num_stops int, "
                                 "stops array<struct<lat:double,lon:double>>")


def test_geofence_edges(spark):
    assert filter_trips_near(trips_of(spark, [(37.63030, -122.37896)])).count() == 1
    assert filter_trips_near(trips_of(spark, [(37.63031, -122.37896)])).count() == 0
    assert filter_trips_near(trips_of(spark, [(float("nan"), -122.37896)])).count() == 0


def test_identical_stops_cost_base_fare(spark):
    t = trips_of(spark, [(37.62, -122.4), (37.62, -122.4)]).select(fare(path_length_km("stops")).alias("f"))
    assert t.first().f == 3.5
    assert trips_of(spark, []).select(path_length_km("stops").alias("d")).first().d == 0.0


def test_trip_line_rules(spark):
    lines = ["1\t1,0,5,2,37.6,-122.4,37.7,-122.4", "no tab here", "1\t1,0,5", "1\t1,0,5,3,37.6,-122.4,37.7,-122.4",
             "2\t1,0,5,x,37.6", "3\t1,0,5,1,37.6,-122.4,9,9\r", "4\t1,0,5,-2", "5\t1,0,5,2,37.6,-122.4,37.7,,,"]
    df = spark.createDataFrame([("t", i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no bigint, value string")
    bad = {r.line_no: r.reason for r in malformed_trip_lines(df).collect()}
    assert bad == {2: "no_tab", 3: "too_few_fields", 4: "too_few_points", 8: "too_few_points"}
    good = {r.line_no: r for r in read_trips(df).collect()}
    assert set(good) == {1, 5, 6, 7}
    assert good[5].num_stops == 0 and good[5].stops == []
    assert [(p.lat, p.lon) for p in good[6].stops] == [(37.6, -122.4)]
    assert good[7].num_stops == -2 and good[7].stops == []
    assert set(good) | set(bad) == set(range(1, 9))
