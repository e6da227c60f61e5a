"""Per-row track states and the reports built on them, against the sequential model."""

import math
import os

import pytest
from pyspark.sql import functions as F

from farepath.operators import tracks
from farepath.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root):
    g = read_table(spark, os.path.join(data_root, request.param), "gps_segments")
    return g, [r.asDict() for r in g.collect()]


def test_bursts_are_split(spark):
    # Made-up track: 2,700 segments within one day, then 300 spread over four weeks.
    day = 86_400_000
    times = [i * 20_000 for i in range(2700)] + [day + i * 8_000_000 for i in range(300)]
    rows = [(0, t, 37.6, -122.4, i % 3 != 0, t + 10_000, 37.601, -122.4, i % 3 != 1) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "taxi_id int, start_ms bigint, start_lat double, start_lon double, "
                                     "start_occupied boolean, end_ms bigint, end_lat double, end_lon double, "
                                     "end_occupied boolean")
    st = tracks.track_states(df, chunk_rows=100)
    sizes = [r.n for r in st.groupBy("chunk").agg(F.count("*").alias("n")).collect()]
    assert max(sizes) <= 300 and len(sizes) >= 25
    assert sorted(tracks.build_trips(df, chunk_rows=100).collect()) == sorted(tracks.build_trips(df).collect())
