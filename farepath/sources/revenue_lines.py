"""The ``date<TAB>revenue`` text format of daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farepath.functions.text import double_text


def daily_revenue_line(daily: DataFrame) -> DataFrame:
    """Add ``line``: ``yyyy-MM-dd``, a tab and the unrounded revenue.

    Revenue of trips whose start no DATE can hold has no line.
    """
    return daily.filter("service_date IS NOT NULL").withColumn(
        "line", F.concat(F.col("service_date").cast("string"), F.lit("\t"), double_text("revenue")))


def read_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of ``date<TAB>revenue`` lines back as ``service_date``, ``revenue``."""
    t = spark.read.text(path)
    return t.select(F.to_date(F.substring_index("value", "\t", 1)).alias("service_date"),
                    F.substring_index("value", "\t", -1).cast("double").alias("revenue"))
