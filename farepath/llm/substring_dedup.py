"""Removing long byte strings that occur more than once.

Each string belongs to an anchor, the least hash of the shorter strings inside
it, so equal strings belong to the same anchor. Strings of one anchor that begin
next to each other make a stretch. The different stretches of each anchor that
occurs again are dealt out by anchor, and each task sorts the suffixes of its
stretches. Equal strings are neighbours there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from farepath.llm.frames import add_columns, discard, slices, utf8, written
from farepath.llm.shingles import mixed

LENGTH = 200
#: Bytes whose suffixes are sorted at a time; the stretches of one anchor stay together.
BLOCK_BYTES = 1 << 20
#: Strings that are compared with their neighbours at a time.
COMPARED = 1 << 14
#: Ends each stretch; no UTF-8 text holds it.
GAP = b"\xff"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _slide(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[: len(values) - (width - size)], values[width - size :])


def stretches(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Cuts the strings of ``length`` bytes of a text into stretches.

    Returns, for each, the hash of its anchor, a hash of its bytes, the first
    start, the number of starts, and whether a string may repeat inside it. Equal
    strings have equal anchors.
    """
    gram = length // 2
    width = length - gram + 1
    if len(text) < length:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    powers = np.multiply.accumulate(np.full(len(data), _BASE))
    inverse = np.multiply.accumulate(np.full(len(data), _INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(data * powers, dtype=np.uint64))
    hashes = mixed((sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1])
    least = _slide(hashes, width, np.minimum)

    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    count = np.diff(np.append(first, len(least)))
    pieces = -(-count // width)  # an anchor that comes again and again would make a long stretch
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first, end = np.repeat(first, pieces) + piece * width, np.repeat(first + count, pieces)
    count = np.minimum(width, end - first)
    whole = mixed((sums[first + count - 1 + length] - sums[first]) * inverse[first] + count.astype(np.uint64))

    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    places = places[np.argsort(hashes[places], kind="stable")]
    close = (hashes[places[1:]] == hashes[places[:-1]]) & (places[1:] - places[:-1] < width)
    return least[first], whole, first, count, np.isin(least[first], hashes[places[1:][close]])


def suffix_array(text: bytes, depth: int, starts: np.ndarray | None = None) -> list[int]:
    """Starts of suffixes in the order of their first ``depth`` bytes, by two-stage sorting.

    Only suffixes smaller than the one after them are compared. In each bucket of
    a first byte the others come first, in the order in which a scan of the
    sorted suffixes meets their successors. With ``starts``, only these suffixes
    are sorted, and those that their order follows from.
    """
    n = len(text)
    data = np.frombuffer(text, np.uint8)
    rise = np.append(np.diff(data.astype(np.int16)), -1)  # the end is smaller than any byte
    turn = np.where(rise != 0, np.arange(n), n)
    smaller = rise[np.minimum.accumulate(turn[::-1])[::-1]] > 0
    wanted = np.ones(n, bool)
    if starts is not None:
        settled = np.minimum.accumulate(np.where(smaller, np.arange(n), n - 1)[::-1])[::-1]
        reach = np.zeros(n, np.int64)
        reach[starts] = settled[starts]
        wanted = np.maximum.accumulate(reach) >= np.arange(n)
        wanted[: starts.min(initial=n)] = False
    counts = np.bincount(data[wanted], minlength=256)
    ends = np.cumsum(counts)
    front = ends - counts
    order = np.empty(int(ends[-1]), np.int64)
    direct = np.array(sorted(np.flatnonzero(smaller & wanted).tolist(), key=lambda i: text[i : i + depth]), np.int64)
    own = np.bincount(data[direct], minlength=256)
    order[np.arange(len(direct)) + np.repeat(ends - np.cumsum(own), own)] = direct
    induced = wanted & ~smaller
    if induced[n - 1]:
        order[front[data[-1]]] = n - 1
        front[data[-1]] += 1

    def before(found: np.ndarray) -> np.ndarray:
        found = found[found > 0] - 1
        return found[induced[found]]

    for byte in np.flatnonzero(counts).tolist():
        done = ends[byte] - counts[byte]
        while done < front[byte]:  # runs of the same byte
            more = before(order[done : front[byte]])
            more = more[data[more] == byte]
            done = front[byte]
            order[done : done + len(more)] = more
            front[byte] += len(more)
        more = before(order[ends[byte] - counts[byte] : ends[byte]])
        more = more[data[more] > byte]
        more = more[np.argsort(data[more], kind="stable")]
        sizes = np.bincount(data[more], minlength=256)
        order[np.arange(len(more)) + np.repeat(front - np.cumsum(sizes) + sizes, sizes)] = more
        front += sizes
    return order.tolist()


def repeated_runs(found: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts of strings of ``length`` bytes that occur more than once in the stretches: number of the stretch, first and last start.

    ``copies`` says how often each stretch occurs.
    """
    text = GAP.join([*found, b""])
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    begins = np.cumsum(sizes + 1) - sizes - 1
    strings = sizes - length + 1
    owner = np.repeat(np.arange(len(found)), strings)
    starts = np.arange(len(owner)) + (begins - np.cumsum(strings) + strings)[owner]
    times = np.zeros(len(text), np.int64)
    times[starts] = copies[owner]

    order = np.array(suffix_array(text, length, starts), np.int64)
    order = order[times[order] > 0]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), COMPARED):
        part = windows[order[at - 1 : at + COMPARED]]
        new[at : at + COMPARED] = (part[1:] != part[:-1]).any(axis=1)
    string = np.cumsum(new) - 1
    again = np.sort(order[np.bincount(string, times[order])[string] > 1])
    first = again[np.diff(again, prepend=-2) > 1]
    last = again[np.diff(again, append=len(text) + 1) > 1]
    owner = np.searchsorted(begins, first, "right") - 1
    return owner, first - begins[owner], last - begins[owner]


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the bytes that repeated strings leave, as ``remaining`` (binary).

    A byte goes where a string of ``length`` bytes that also starts anywhere
    else, in any document or the same, covers it. Matches never cross documents
    and are judged on the input. ``n_bytes``, ``n_removed`` and ``n_spans`` (runs
    of removed bytes) are added or replaced. Null counts as empty.
    """
    keyed = docs.filter(F.octet_length("text") >= length).select("text", F.xxhash64("text").alias("_text"))
    texts = written(keyed.groupBy("_text").agg(F.first("text").alias("text"), F.count("*").alias("copies")), "distinct-texts")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = [stretches(t, length) for t in utf8(batch.column(1))]
            owners = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            anchor, stretch, start, count, inside = (np.concatenate([f[k] for f in found]) for k in range(5))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owners), batch.column(2).take(owners), pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(inside)],
                names=["_text", "copies", "anchor", "stretch", "start", "count", "inside"])

    found = texts.select("_text", "text", "copies").mapInArrow(find, "_text bigint, copies bigint, anchor bigint, stretch bigint, start int, count int, inside boolean")
    often = F.sum(F.col("copies") + F.col("inside").cast("int")).over(W.partitionBy("anchor"))
    again = written(found.withColumn("_often", often).filter("_often > 1").drop("_often", "inside"), "repeated-anchors")
    different = again.groupBy("anchor", "stretch").agg(F.min(F.struct("_text", "start", "count")).alias("at"), F.sum("copies").alias("copies"))
    by_text = different.groupBy(F.col("at._text").alias("_text")).agg(F.collect_list(F.struct("anchor", "stretch", "copies", "at.start", "at.count")).alias("own"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            own = batch.column(1)
            rows, owners = own.flatten(), np.repeat(np.arange(len(own)), own.value_lengths().to_numpy(zero_copy_only=False))
            anchor, stretch, copies, start, count = rows.flatten()
            texts = utf8(batch.column(0))
            pieces = [texts[o][s : s + n + length - 1] for o, s, n in zip(owners.tolist(), start.to_pylist(), count.to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([anchor, stretch, copies, pa.array(pieces, pa.binary())], names=["anchor", "stretch", "copies", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            anchor, stretch, copies, pieces = zip(*held, strict=True)
            owner, first, last = repeated_runs(list(pieces), np.array(copies), length)
            return pa.RecordBatch.from_arrays([pa.array(np.array(anchor)[owner]), pa.array(np.array(stretch)[owner]), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                                              names=["anchor", "stretch", "first", "last"])

        held: list[tuple[int, int, int, bytes]] = []
        size, previous = 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != previous and size >= BLOCK_BYTES:
                    yield result()
                    held, size = [], 0
                held.append(row)
                size, previous = size + len(row[3]), row[0]
        if held:
            yield result()

    pieces = texts.select("_text", "text").join(by_text, "_text").select("text", "own").mapInArrow(cut, "anchor bigint, stretch bigint, copies bigint, bytes binary")
    runs = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "anchor bigint, stretch bigint, first int, last int")
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    covered = written(again.join(runs, ["anchor", "stretch"]).groupBy("_text").agg(F.array_sort(F.collect_list(span)).alias("_runs")), "repeated-strings")
    discard(texts, again)

    def remove(batch: pa.RecordBatch) -> list[pa.Array]:
        out: list[tuple] = []
        for text, runs in zip(utf8(batch.column("text")), batch.column("_runs").to_pylist(), strict=True):
            spans: list[list[int]] = []
            for run in runs or ():
                if spans and run["first"] <= spans[-1][1]:
                    spans[-1][1] = run["last"] + length
                else:
                    spans.append([run["first"], run["last"] + length])
            cuts = [0, *(x for s in spans for x in s), len(text)]
            rest = b"".join([text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)])
            out.append((rest, len(text), len(text) - len(rest), len(spans)))
        columns = list(zip(*out, strict=True)) or [()] * 4
        return [pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])]

    order = [c for c in docs.columns if c not in ("remaining", "n_bytes", "n_removed", "n_spans")]
    joined = docs.withColumn("_text", F.xxhash64("text")).join(covered, "_text", "left")
    return add_columns(joined, remove, "remaining binary, n_bytes bigint, n_removed bigint, n_spans bigint").select(*order, "remaining", "n_bytes", "n_removed", "n_spans")
