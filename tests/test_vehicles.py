"""Separate vehicles, shared rides and waits, against plain-Python versions."""

import os

import pytest

from farepath.operators import sharing, vehicles, waits
from farepath.operators.components import connected_components
from farepath.schemas import GPS_SEGMENTS, TRIPS
from farepath.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root):
    g = read_table(spark, os.path.join(data_root, request.param), "gps_segments")
    return g, [r.asDict() for r in g.collect()]


def roots(nodes, links):
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            up[n] = up[up[n]]
            n = up[n]
        return n

    for a, b in links:
        up[top(a)] = top(b)
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(5_000)] + [(10_000, i) for i in range(10_001, 10_400)] + [(20_000 + i, 20_000 + (i + 1) % 7) for i in range(7)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = roots({n for link in links for n in link}, links)
    assert found.keys() == want.keys()
    assert len({(found[n], want[n]) for n in want}) == len(set(want.values())) == len(set(found.values())) == 3
    assert connected_components(spark.createDataFrame([(1, 1)], "a bigint, b bigint")).collect() == []


def test_no_rows_give_no_vehicles_rides_or_waits(spark):
    g = spark.createDataFrame([], GPS_SEGMENTS)
    assert vehicles.unknown_taxi_trips(g).collect() == waits.waits_near(g).collect() == []
    assert sharing.shared_ride_matches(spark.createDataFrame([], TRIPS)).collect() == []
