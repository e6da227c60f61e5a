"""Reading the input tables of a data folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farepath.session import new_output_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_once(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet to the new folder ``path`` and lets its shuffle files go, which only this write needs.

    Otherwise they stay on the executors' disks until Spark happens to collect
    them, and a job of many steps holds those of all its steps at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP, "false")
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, so that later steps start from files."""
    path = new_output_dir(df.sparkSession, name)
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
