"""Spark results against the same results stated in SQL and run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from farepath import jobs
from farepath.operators import approx, segments

CASES = {
    "filter_occupied": segments.FILTER_OCCUPIED_SQL,
    "filter_bounds": segments.FILTER_BOUNDS_SQL,
    "filter_duration": segments.FILTER_DURATION_SQL,
    "valid_segments": segments.VALID_SEGMENTS_SQL,
    "classify_transitions": segments.CLASSIFY_TRANSITIONS_SQL,
    "with_segment_distance": segments.WITH_SEGMENT_DISTANCE_SQL,
    "dedupe_segments": segments.DEDUPE_SEGMENTS_SQL,
    "duplicate_segments": segments.DUPLICATE_SEGMENTS_SQL,
    "late_segments": segments.LATE_SEGMENTS_SQL,
    "taxi_segment_stats": segments.TAXI_SEGMENT_STATS_SQL,
    "approx_top_pickup_cells": approx.TOP_PICKUP_CELLS_SQL,
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 3)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW gps_segments AS SELECT * FROM read_parquet('{path}/gps_segments.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    rel = con.execute(CASES[name])
    cols = [d[0] for d in rel.description]
    expected = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=repr)
    got_df = getattr(jobs, name)(spark, path)
    assert got_df.columns == cols
    got = sorted((tuple(norm(v) for v in r) for r in got_df.collect()), key=repr)
    assert got == expected
