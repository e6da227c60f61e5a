"""Command line: ``python -m farepath <input> <output>`` runs the two-stage application.

Reads every text file under <input>, writes trips to <output>/pass1 and daily
airport revenue to <output>/pass2, and prints the time of each stage.
"""

from __future__ import annotations

import argparse
import time
from uuid import uuid4

from farepath.plans.pipeline import parse_stage, parsed_segments, revenue_stage, skipped_trip_lines, trips_stage
from farepath.session import build_session
from farepath.sources.text_files import scan_lines


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="farepath", description="Segment text files to trips and daily airport revenue.")
    p.add_argument("input", help="folder or glob of segment text files (plain or compressed)")
    p.add_argument("output", help="output root; pass1 and pass2 must not exist")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    p.add_argument("--stage", choices=["all", "trips", "revenue"], default="all",
                   help="run both stages, or one stage alone (revenue reads only <output>/pass1)")
    args = p.parse_args(argv)
    spark = build_session(args.master)
    root = args.output.rstrip("/")
    if args.stage in ("all", "trips"):
        t0 = time.time()
        parsed = f"{root}/parsed-{uuid4().hex}"
        lines, bad = parse_stage(spark, scan_lines(spark, args.input, line_numbers=False, keep_bom=False), parsed)
        trips_stage(spark, parsed_segments(spark, parsed), f"{root}/pass1")
        print(f"Trip construction finished in {time.time() - t0:.0f} seconds ({lines} lines, {bad} malformed).")
    if args.stage in ("all", "revenue"):
        t0 = time.time()
        days = revenue_stage(spark, f"{root}/pass1", f"{root}/pass2").count()
        skipped = skipped_trip_lines(spark, f"{root}/pass1")
        print(f"Revenue calculation finished in {time.time() - t0:.0f} seconds ({days} days, {skipped} malformed trip lines).")
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
