"""Shared steps over document tables: Arrow batches, written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farepath.session import new_output_dir
from farepath.tables import write_once


#: Rows of two or three numbers that may be sent to every executor.
BROADCAST_ROWS = 1_000_000
#: Rows that Python works on at a time; Spark's own batches can hold several times as many long texts.
ROWS = 1_000

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, null as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs no more than its own running tasks.
    """
    path = new_output_dir(df.sparkSession, name)
    write_once(df, path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[back] = path
    return back


def discard(*tables: DataFrame) -> None:
    """Deletes the files of tables that ``written`` returned; nothing may read them afterwards."""
    for table in tables:
        jvm = table.sparkSession._jvm
        folder = jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def hinted(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, written and marked for broadcasting where it has at most ``rows`` rows; joined by a shuffle otherwise."""
    df = written(df, "keys")
    return F.broadcast(df) if df.count() <= rows else df


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ROWS rows."""
    for at in range(0, len(batch), ROWS):
        yield batch.slice(at, ROWS)


def parts(batch: pa.RecordBatch, sizes: pa.Array | pa.ChunkedArray, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose ``sizes`` (null: 0) add up to about ``limit``; a larger row is a run of its own or ends one."""
    total = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(np.concatenate([[0], total[:-1]]) // limit, prepend=-1)).tolist() if len(batch) else []
    for at, to in zip(cuts, [*cuts[1:], len(batch)], strict=True):
        yield batch.slice(at, to - at)


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], Iterable], fields: str) -> DataFrame:
    """``df`` with the columns that ``compute`` returns for each part of an Arrow batch.

    ``fields`` is a DDL string naming them; columns of the same names are replaced.
    """
    new = T.StructType.fromDDL(fields)
    kept = [f for f in df.schema.fields if f.name not in new.names]
    names = [f.name for f in kept]
    schema = T.StructType(kept + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, *compute(batch)], names=schema.names)

    return df.mapInArrow(run, schema)
