import time

from pyspark.sql import functions as F

from farepath.llm.frames import written
from farepath.tables import stored


def shuffle_files(spark):
    blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllBlocks()
    return {name for name in (blocks.apply(i).name() for i in range(blocks.size())) if name.startswith("shuffle")}


def test_written_tables_leave_no_shuffle_files(spark):
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n"))
    for write in (written, stored):
        before = shuffle_files(spark)
        assert write(rows, "counts").count() == 7
        until = time.time() + 20
        # The count above shuffles too, in at most one file pair for each input file.
        while (left := {n.split("_")[1] for n in shuffle_files(spark) - before}) and len(left) > 1 and time.time() < until:
            time.sleep(0.2)
        assert len(left) <= 1
