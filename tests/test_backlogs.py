"""Streams that find many made-up files waiting take them up together."""

import os

from farepath.plans.storage import RevenueTable, incremental_daily_revenue
from farepath.streaming.ingest import ingest_lines


def write_files(folder, lines):
    os.makedirs(folder)
    for n, line in enumerate(lines):
        with open(f"{folder}/part-{n}", "w") as out:
            out.write(line + "\n")


def test_waiting_trip_files_are_merged_together(spark, workdir):
    trip = "\t1,1791789132000,1791789932000,2,37.62131,-122.37896,37.63,-122.38"
    write_files(f"{workdir}/in", [f"{taxi}{trip}" for taxi in range(12)])
    for late in (0, 1):
        if late:
            write_files(f"{workdir}/in/late", [f"99{trip}"])
        rows = incremental_daily_revenue(spark, f"{workdir}/in", f"{workdir}/table", f"{workdir}/checkpoint").collect()
        assert [r.trips for r in rows] == [12 + late]
        table = RevenueTable(spark, f"{workdir}/table")
        assert table.merged_files().count() == 12 + late
        assert table.latest_version() == 1 + late


def test_waiting_feed_files_are_parsed_together(spark, workdir):
    line = ",2026-10-12 00:00:00,37.7,-122.4,E,2026-10-12 00:01:00,37.8,-122.4,M"
    write_files(f"{workdir}/in", [f"{taxi}{line}" for taxi in range(12)])
    rows = ingest_lines(spark, f"{workdir}/in", f"{workdir}/segments", f"{workdir}/bad", f"{workdir}/checkpoint").collect()
    assert sorted((r.file_name, r.line_no, r.taxi_id) for r in rows) == sorted((f"part-{n}", 1, n) for n in range(12))
    assert [f for f in os.listdir(f"{workdir}/segments") if f.startswith("batch=")] == ["batch=0"]
