"""Dropping lines that recur across documents.

Two Bloom filters, one for line keys seen once and one for keys seen at least
twice, are built in one scan. Only lines that hit the second filter leave their
task: their keys are counted exactly, so a false hit costs a little shuffling
and never a line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farepath.llm.frames import add_columns, utf8, written

SPACE = b" \t\n\v\f\r"
SEGMENT_BITS = 20
FILTER_BITS = 28


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: the text without outer white space, A-Z lower-cased."""
    return line.strip(SPACE).lower()


def _positions(keys: np.ndarray, bits: int) -> np.ndarray:
    """The two filter positions of each 64-bit key hash."""
    mask = np.uint64((1 << bits) - 1)
    return np.concatenate([keys & mask, (keys >> np.uint64(32)) & mask]).astype(np.uint32)


def _seen_twice(docs: DataFrame, bits: int) -> dict[int, bytes]:
    """The filter of keys seen in two or more documents, by segment; at most 2**bits bits in all."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.empty(0, np.uint64)]
        for batch in batches:
            keys: list[int] = []
            for text in utf8(batch.column(0)):
                keys.extend(map(xxhash.xxh3_64_intdigest, {line_key(x) for x in split_lines(text)}))
            found.append(np.array(keys, np.uint64))
        positions, counts = np.unique(_positions(np.concatenate(found), bits), return_counts=True)
        segments = positions >> SEGMENT_BITS
        for s in np.unique(segments).tolist():
            lo, hi = np.searchsorted(segments, [s, s + 1])
            own, many = positions[lo:hi], counts[lo:hi] > 1
            yield pa.RecordBatch.from_pydict({"segment": pa.array([s], pa.int32()), "once": [own.tobytes()], "twice": [own[many].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << SEGMENT_BITS
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = filters.setdefault(row["segment"], (np.zeros(size, bool), np.zeros(size, bool)))
                seen, again = (np.frombuffer(row[k], np.uint32) & np.uint32(size - 1) for k in ("once", "twice"))
                twice[seen] |= once[seen]
                twice[again] = True
                once[seen] = True
        for s, (_, twice) in filters.items():
            if twice.any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([s], pa.int32()), "bits": [np.packbits(twice).tobytes()]})

    parts = docs.select("text").mapInArrow(scan, "segment int, once binary, twice binary")
    merged = parts.repartition("segment").mapInArrow(merge, "segment int, bits binary")
    return {r["segment"]: bytes(r["bits"]) for r in merged.toLocalIterator()}


def _suspects(docs: DataFrame, bits: int) -> DataFrame:
    """Lines whose key hits the filter of repeated keys, with a mark on a key's first line of each document."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(_seen_twice(docs, bits))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = np.zeros(1 << (bits - 3), np.uint8)
        width = 1 << (SEGMENT_BITS - 3)
        for s, packed in shared.value.items():
            filters[s * width : (s + 1) * width] = np.frombuffer(packed, np.uint8)

        def hit(keys: np.ndarray) -> np.ndarray:
            at = _positions(keys, bits)
            on = (filters[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1
            return (on[: len(keys)] & on[len(keys) :]).astype(bool)

        for batch in batches:
            keys, rows, numbers = [], [], []
            for row, text in enumerate(utf8(batch.column(1))):
                own = [line_key(x) for x in split_lines(text)]
                keys += own
                rows += [row] * len(own)
                numbers += range(len(own))
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
            at = [i for i in np.flatnonzero(hit(hashes)).tolist() if keys[i]]
            seen: set[tuple[int, bytes]] = set()
            first = []
            for i in at:
                first.append((rows[i], keys[i]) not in seen)
                seen.add((rows[i], keys[i]))
            own_rows = pa.array([rows[i] for i in at], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(own_rows), pa.array([numbers[i] for i in at], pa.int32()), pa.array([keys[i] for i in at], pa.binary()), pa.array(first, pa.bool_())],
                names=["_row", "_part", "_key", "_first"])

    return docs.select("_row", "text").mapInArrow(find, "_row string, _part int, _key binary, _first boolean")


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a string "doc_id:hash of the text"; equal rows have equal keys."""
    return docs.withColumn("_row", F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text").cast("string")))


def split_lines(text: bytes) -> list[bytes]:
    """The lines of a text; an empty text is one empty line."""
    return text.split(b"\n")


def without_parts(docs: DataFrame, gone: DataFrame, split: Callable[[bytes], list[bytes]], glue: bytes, total: str) -> DataFrame:
    """``docs`` without the parts of texts listed in ``gone`` (_row, _part: its number).

    ``split`` cuts a text and ``glue`` joins what stays. The number of parts
    before is added as column ``total``, that of the dropped ones as ``n_dropped``.
    """
    def rebuild(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, sizes, dropped = [], [], []
        for text, parts in zip(utf8(batch.column("text")), batch.column("_gone").to_pylist(), strict=True):
            own, out = split(text), set(parts or ())
            texts.append(glue.join([x for i, x in enumerate(own) if i not in out]) if out else text)
            sizes.append(len(own))
            dropped.append(len(out))
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())]

    by_row = gone.groupBy("_row").agg(F.collect_set("_part").alias("_gone"))
    order = [c for c in docs.columns if c not in (total, "n_dropped")]
    result = add_columns(with_row_key(docs).join(by_row, "_row", "left"), rebuild, f"text string, {total} bigint, n_dropped bigint")
    return result.select(*order, total, "n_dropped")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 1, keep_first: bool = True,
                        filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without the lines whose key occurs in at least ``min_docs`` documents.

    Lines are split at line feeds and keyed by ``line_key``; keys shorter than
    ``min_chars`` code points always stay. With ``keep_first`` the line with the
    lowest (doc_id, line number) of each key stays too. A null or empty text is
    one empty line. ``text`` becomes the remaining lines joined by line feeds;
    ``n_lines`` (before dropping) and ``n_dropped`` are added or replaced.

    The filters take at most 2**filter_bits bits each. A corpus that fills them
    is still counted exactly; more of its lines are then shuffled.
    """
    keyed = with_row_key(docs)
    lines = written(_suspects(keyed, filter_bits), "suspect-lines")
    counted = lines.filter(F.char_length(F.col("_key").cast("string")) >= min_chars).groupBy("_key")
    place = F.struct(F.substring_index("_row", ":", 1).try_cast("bigint").alias("doc"), "_row", "_part")
    repeated = counted.agg(F.count_if("_first").alias("_docs"), F.min(place).alias("_kept")).filter(F.col("_docs") >= min_docs)
    gone = lines.join(repeated, "_key")
    if keep_first:
        gone = gone.filter((F.col("_row") != F.col("_kept._row")) | (F.col("_part") != F.col("_kept._part")))
    return without_parts(docs, gone, split_lines, b"\n", "n_lines")
