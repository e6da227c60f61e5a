"""Tokenised corpora in files: one long id array, cut into blocks, with compact document boundaries.

``<path>/blocks`` holds rows of consecutive whole documents in ascending doc_id
order: their ids end to end as 16- or 32-bit little-endian integers, and the
places where documents end as an Elias-Fano list, from which a document's
offsets are selected without a table of 64-bit numbers. ``<path>/starts`` holds
the number of ids before each block. Both are Parquet written by Spark, so a
lost task leaves nothing behind and any storage that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from farepath.llm import elias_fano
from farepath.llm.bpe import WordEncoder, encoder
from farepath.llm.frames import slices

#: Ids after which a block ends.
BLOCK_IDS = 1 << 20
_BLOCK = "part int, block int, n_ids bigint, n_unnamed int, first_doc bigint, docs binary, ends binary, width int, ids binary"


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encodes every whole text of ``docs`` and writes the ids to the new folder ``path``.

    ``end_id`` follows each document; null and empty texts consist of it alone.
    Documents are in ascending doc_id order, those without an id first; repeated
    ids keep all of their documents, in no particular order among themselves.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(WordEncoder, shared.value)
        width = 2 if max(end_id, own.tokenizer.get_vocab_size()) < 1 << 16 else 4
        names: list[int | None] = []
        texts: list[np.ndarray] = []
        size = number = 0

        def block() -> pa.RecordBatch:
            named = np.array([i for i in names if i is not None], np.int64)
            first = int(named[0]) if len(named) else None
            row = {"part": TaskContext.get().partitionId(), "block": number, "n_ids": size, "n_unnamed": len(names) - len(named), "first_doc": first,
                   "docs": elias_fano.encode(named.view(np.uint64) - named.view(np.uint64)[:1]), "ends": elias_fano.encode(np.cumsum([len(t) for t in texts])),
                   "width": width, "ids": np.concatenate(texts).tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("n_unnamed", pa.int32()), ("first_doc", pa.int64()),
                            ("docs", pa.binary()), ("ends", pa.binary()), ("width", pa.int32()), ("ids", pa.binary())])
        for batch in (part for whole in batches for part in slices(whole)):
            found = own.encode(batch.column(1))
            ids, cuts = found.values.to_numpy().astype(f"<u{width}"), found.offsets.to_numpy().tolist()
            for name, a, b in zip(batch.column(0).to_pylist(), cuts, cuts[1:], strict=False):
                names.append(name)
                texts.append(np.append(ids[a:b], ids.dtype.type(end_id)))
                size += len(texts[-1])
                if size >= block_ids:
                    yield block()
                    names, texts, size, number = [], [], 0, number + 1
        if names:
            yield block()

    keyed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_tie"))
    ordered = keyed.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").select("doc_id", "text")
    ordered.mapInArrow(pack, _BLOCK).write.parquet(f"{path}/blocks")

    blocks = spark.read.parquet(f"{path}/blocks").select("part", "block", "n_ids")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(W.orderBy("part")).alias("_before"))
    inside = blocks.select("part", "block", before(W.partitionBy("part").orderBy("block")).alias("_inside"))
    inside.join(parts, "part").select("part", "block", (F.col("_before") + F.col("_inside")).alias("start")).write.parquet(f"{path}/starts")


def _names(row: dict) -> list[int | None]:
    """The doc_ids of a block, those without one first."""
    named = elias_fano.Reader(row["docs"]).values + np.uint64((row["first_doc"] or 0) % (1 << 64))
    return [None] * row["n_unnamed"] + named.view(np.int64).tolist()


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a token folder lies: doc_id, ``start``, ``n_tokens`` and ``ids_crc32`` (of 32-bit ids), end id included.

    Offsets are selected from the stored boundaries, and no ids leave the task
    that reads them.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            names, ends = _names(row), elias_fano.Reader(row["ends"])
            cuts = [0, *map(ends.select, range(ends.size))]
            ids = memoryview(np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * len(names), pa.int32()), pa.array([row["block"]] * len(names), pa.int32()), pa.array(names, pa.int64()),
                 pa.array(cuts[:-1], pa.int64()), pa.array(np.diff(cuts), pa.int64()), pa.array([zlib.crc32(ids[a:b]) for a, b in pairwise(cuts)], pa.int64())],
                names=["part", "block", "doc_id", "_inside", "n_tokens", "ids_crc32"])

    found = spark.read.parquet(f"{path}/blocks").mapInArrow(describe, "part int, block int, doc_id bigint, _inside bigint, n_tokens bigint, ids_crc32 bigint")
    starts = spark.read.parquet(f"{path}/starts")
    return found.join(starts, ["part", "block"]).select("doc_id", (F.col("start") + F.col("_inside")).alias("start"), "n_tokens", "ids_crc32")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, ``start`` (ids before the document) and ``ids``, end id included."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = elias_fano.Reader(row["ends"]).values.astype(np.int64)
                starts = np.append(0, ends[:-1])
                names = _names(row)
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array([row["block"]] * len(ends), pa.int32()), pa.array(names, pa.int64()), pa.array(starts),
                     pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]).astype(np.int32)), pa.array(ids))],
                    names=["part", "block", "doc_id", "_inside", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    found = blocks.mapInArrow(unpack, "part int, block int, doc_id bigint, _inside bigint, ids array<int>")
    starts = spark.read.parquet(f"{path}/starts")
    return found.join(starts, ["part", "block"]).select("doc_id", (F.col("start") + F.col("_inside")).alias("start"), "ids")
