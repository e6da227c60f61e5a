"""Live trip maintenance over a replayed stream of made-up segment files: exact, and safe to re-run."""

import os

from pyspark.sql import functions as F

from farepath.operators.tracks import build_trips
from farepath.streaming.trips import maintain_trips
from farepath.tables import read_table


def test_live_trips_equal_batch_and_rerun_safely(spark, data_root, workdir):
    g = read_table(spark, os.path.join(data_root, "sf0.001"), "gps_segments")
    # Replay in arrival order: one file per arrival week.
    week = F.floor(F.unix_millis("received_at") / F.lit(7 * 86_400_000)).cast("bigint")
    weeks = sorted(r[0] for r in g.select(week).distinct().collect())
    for k in weeks:
        g.filter(week == k).coalesce(1).write.parquet(f"{workdir}/in/w={k}")
    live = maintain_trips(spark, f"{workdir}/in", f"{workdir}/tables", f"{workdir}/ckpt", buckets=4)
    want = sorted(build_trips(g).collect())
    assert sorted(live.trips().collect()) == want
    again = maintain_trips(spark, f"{workdir}/in", f"{workdir}/tables", f"{workdir}/ckpt", buckets=4)
    assert sorted(again.trips().collect()) == want
    # The stream hands a re-run batch the same source file again.
    batch = spark.read.parquet(f"{workdir}/in/w={weeks[-1]}")
    live.apply_batch(batch, len(weeks) - 1)
    assert sorted(live.trips().collect()) == want
