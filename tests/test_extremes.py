"""Extreme times and restarts must not stop a job or change other rows."""

import datetime

from pyspark.sql import functions as F

from farepath import jobs
from farepath.functions.localtime import local_date
from farepath.functions.parsing import local_text_to_epoch_ms
from farepath.operators.segments import duration_test, late_segments, with_segment_speed
from farepath.operators.tracks import build_trips
from farepath.plans.storage import incremental_daily_revenue
from farepath.schemas import SEGMENTS

# A made-up trip that ends at the airport.
TRIP = "7\t1,{},1760000000000,2,37.70,-122.40,37.62131,-122.37896"


def test_padded_time_parts_read_as_their_numbers(spark):
    rows = [("2026-0000010-12 10:00:05",), ("2026-10-12 10:00:00000000005",), ("2026-10-12 10:00:05",)]
    got = spark.createDataFrame(rows, "t string").select(local_text_to_epoch_ms("t")).collect()
    assert [r[0] for r in got] == [1791824405000] * 3


def test_any_instant_has_a_date_or_null(spark):
    rows = [(1791824405000,), (10**16,), (2**63 - 1,), (-(2**63),)]
    df = spark.createDataFrame(rows, "ms bigint").select("ms", F.unix_date(local_date("ms")).alias("day"))
    got = {r.ms: r.day for r in df.collect()}
    assert got == {1791824405000: (datetime.date(2026, 10, 12) - datetime.date(1970, 1, 1)).days, 10**16: 115740740, 2**63 - 1: None, -(2**63): None}


def test_extreme_durations_do_not_overflow(spark):
    df = spark.createDataFrame([(-(2**63), 2**63 - 1), (2**63 - 1, -(2**63)), (0, 5)], "start_ms bigint, end_ms bigint")
    assert [r[0] for r in df.select(duration_test()).collect()] == [False, True, True]


def test_files_merge_once_under_any_checkpoint(spark, workdir):
    import os
    os.makedirs(f"{workdir}/in")
    for n, name in enumerate("ab"):
        with open(f"{workdir}/in/{name}.txt", "w") as f:
            f.write(TRIP.format(1760000000000 - n) + "\n")
        rows = incremental_daily_revenue(spark, f"{workdir}/in", f"{workdir}/table", f"{workdir}/checkpoint-{n}").collect()
        assert sum(r.trips for r in rows) == n + 1


def test_numbers_of_any_width_in_times(spark):
    base = 1791788400000  # 2026-10-12 00:00 in Los Angeles
    rows = {"2026-10-12 00:00:000000123456789": base + 123456789000, "2026-10-12 00:00:123456789012": base + 123456789012000, "2026-10-12 00:00:1" + "0" * 30: 0,
            "9" * 25 + "-10-12 00:00:00": 0, "2025-22-12 00:00:00": base, "2026-9-42 0:0:0 x": base}
    got = spark.createDataFrame([(t,) for t in rows], "t string").select("t", local_text_to_epoch_ms("t").alias("ms")).collect()
    found = {r.t: r.ms for r in got}
    far = "2026-10-12 00:00:123456789012"
    assert abs(found.pop(far) - rows.pop(far)) <= 3_600_000  # summer time may be on or off that far ahead
    # Summer time ends between the two instants.
    assert found == {**rows, "2026-10-12 00:00:000000123456789": found["2026-10-12 00:00:000000123456789"]}
    assert abs(found["2026-10-12 00:00:000000123456789"] - base - 123456789000) <= 3_600_000


def test_segments_with_far_apart_times_stop_no_job(spark):
    lat, lon = 37.62131, -122.37896
    trip = [(1, 1000, lat, lon, False, 2000, lat, lon, True), (1, 2000, lat, lon, True, 3000, lat, lon, False)]
    odd = [(2, 2**63 - 1, lat, lon, True, -(2**63), lat, lon, True), (2, -(2**63), lat, lon, True, 2**63 - 1, lat, lon, True)]
    df = spark.createDataFrame(trip + odd, SEGMENTS)
    assert [(r.taxi_id, r.start_ms) for r in build_trips(df).collect()] == [(1, 2000)]
    speeds = [r.speed_kmh for r in with_segment_speed(df).filter("taxi_id = 2").collect()]
    assert speeds == [0.0, 0.0]


def test_revenue_without_a_date_has_no_line(spark, workdir):
    lines = [("a", n, TRIP.format(ms)) for n, ms in enumerate([1760000000000, 2**63 - 1, 500_000_000_000_000])] + [("a", 9, "no tab")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, value string").write.parquet(f"{workdir}/trip_lines.parquet")
    days = jobs.airport_revenue(spark, workdir).selectExpr("CAST(service_date AS STRING) day").collect()
    assert sorted(r.day for r in days) == ["+17814-05-15", "2025-10-09"]


def test_a_lateness_within_a_millisecond_counts(spark):
    at = datetime.datetime(2026, 5, 4, 12, 0, 0, 500, tzinfo=datetime.UTC)
    end = int(at.timestamp()) * 1000 - 3_600_000
    df = spark.createDataFrame([(1, 0, end, at), (2, 0, end, at.replace(microsecond=0)), (3, 0, -(2**63), at)], "taxi_id int, start_ms bigint, end_ms bigint, received_at timestamp")
    assert [r.taxi_id for r in late_segments(df).collect()] == [1]
