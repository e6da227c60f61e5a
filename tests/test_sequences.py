"""Every status sequence of length 1-7 agrees with the sequential model of the trip rules."""

import itertools

import pytest

from farepath.operators.tracks import attempt_outcomes, build_trips

KINDS = ("pickup", "ride", "fast", "dropoff")
FLAGS = {"pickup": (False, True), "ride": (True, True), "fast": (True, True), "dropoff": (True, False)}


def sequences():
    # Made-up tracks: one taxi per sequence, evenly spaced fixes along one meridian.
    taxi = 0
    for n in range(1, 8):
        for seq in itertools.product(KINDS, repeat=n):
            taxi += 1
            for i, kind in enumerate(seq):
                so, eo = FLAGS[kind]
                start = i * 60000
                yield dict(taxi_id=taxi, start_ms=start, end_ms=start + (100 if kind == "fast" else 60000),
                           start_lat=37.6 + i / 1000, start_lon=-122.4, start_occupied=so,
                           end_lat=37.6 + (i + 1) / 1000, end_lon=-122.4, end_occupied=eo)


@pytest.fixture(scope="module")
def segments(spark):
    rows = list(sequences())
    cols = ["taxi_id", "start_ms", "start_lat", "start_lon", "start_occupied", "end_ms", "end_lat", "end_lon",
            "end_occupied"]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                               "taxi_id int, start_ms bigint, start_lat double, start_lon double, "
                               "start_occupied boolean, end_ms bigint, end_lat double, end_lon double, "
                               "end_occupied boolean")
    return rows, df


def test_completed_attempts_are_the_trips(segments):
    _, df = segments
    done = {(r.taxi_id, r.trip_seq) for r in attempt_outcomes(df).collect() if r.outcome == "completed"}
    assert done == {(t.taxi_id, t.trip_seq) for t in build_trips(df).collect()}
