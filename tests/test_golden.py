"""End-to-end checks on hand-written segment lines with known trips and totals."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from farepath.operators.revenue import airport_revenue
from farepath.operators.segments import valid_segments
from farepath.operators.tracks import build_trips
from farepath.sources.segment_lines import malformed_lines, parse_segments
from fixtures import GOLDEN_DAILY, GOLDEN_LINES, GOLDEN_TRIPS


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("golden.csv", i + 1, v) for i, v in enumerate(GOLDEN_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_counts(lines):
    segs = parse_segments(lines)
    assert malformed_lines(lines).count() == 2
    assert segs.count() == 25
    assert valid_segments(segs).count() == 20


def test_malformed_are_the_short_lines(lines):
    got = sorted(r.line_no for r in malformed_lines(lines).collect())
    assert got == [25, 26]


def test_bad_taxi_id_is_zero_and_m_lowercase_is_empty(lines):
    segs = {r.line_no: r for r in parse_segments(lines).collect()}
    assert segs[27].taxi_id == 0
    assert segs[20].end_occupied is False
    assert segs[19].end_ms == 0
    assert segs[24].start_ms == 0


@pytest.mark.parametrize("chunk_rows", [2_000_000, 1, 2])
def test_trips(lines, chunk_rows):
    trips = build_trips(parse_segments(lines), chunk_rows=chunk_rows).collect()
    got = sorted((t.taxi_id, t.trip_seq, t.start_ms, t.end_ms, [p.lat for p in t.stops]) for t in trips)
    assert got == [(a, b, c, d, e) for a, b, c, d, e, _, _ in GOLDEN_TRIPS]


def test_daily_airport_revenue(lines):
    rows = airport_revenue(build_trips(parse_segments(lines))).collect()
    got = {r.service_date.isoformat(): r.revenue for r in rows}
    assert set(got) == set(GOLDEN_DAILY)
    for k, v in GOLDEN_DAILY.items():
        assert math.isclose(got[k], v, abs_tol=1e-6)


def test_empty_input_gives_nothing(spark):
    empty = spark.createDataFrame([], "file_name string, line_no bigint, value string")
    assert build_trips(parse_segments(empty)).count() == 0
    assert airport_revenue(build_trips(parse_segments(empty))).count() == 0


def test_session_time_zone_does_not_matter(spark, lines):
    before = sorted(airport_revenue(build_trips(parse_segments(lines))).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = sorted(airport_revenue(build_trips(parse_segments(lines))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert any(r.service_date == date(1969, 12, 31) for r in after)


def test_row_order_and_partitioning_do_not_matter(lines):
    base = sorted(build_trips(parse_segments(lines)).collect())
    shuffled = lines.repartition(7).orderBy(F.rand(3))
    assert sorted(build_trips(parse_segments(shuffled)).collect()) == base


def test_empty_feed_folder_gives_no_rows(spark, workdir):
    import os
    from farepath.plans.pipeline import run_pipeline
    os.makedirs(f"{workdir}/in")
    open(f"{workdir}/in/empty.csv", "w").close()
    result = run_pipeline(spark, f"{workdir}/in", f"{workdir}/out")
    assert result.daily.count() == 0 and result.lines == 0 and result.malformed_lines == 0
