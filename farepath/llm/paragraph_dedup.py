"""Dropping paragraphs that nearly repeat another one.

A paragraph ends at a line feed or at the end of a sentence, so that a passage
is also found where it was pasted into the middle of other text.

Paragraphs whose MinHash values agree in a whole band meet; the exact Jaccard
similarity of those that meet decides, and of each connected group the first
paragraph stays.

A passage seldom begins and ends with a paragraph, and its short sentences say
too little alone. So a dropped paragraph can take along the words around it that
also stand around the paragraph that stays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farepath.llm.frames import add_columns, hinted, parts, slices, utf8, written
from farepath.llm.jaccard_join import meeting_sets, similar_groups
from farepath.llm.line_dedup import with_row_key, without_parts
from farepath.llm.shingles import mixed, shingle_set, shingle_sets

SHINGLE_WORDS = 5
PERCENT = 80
MIN_WORDS = 8
RECALL = 0.995
#: Fewer words than this, equal at the edge of a longer sentence, can be so by chance.
EDGE_WORDS = 3
#: Bytes of text whose paragraphs are described at a time.
TEXT_BYTES = 300_000
#: Surroundings of paragraphs that may be sent to every executor.
SENT_TEXTS = 50_000
#: Unlike paragraphs, of this similarity, should seldom meet.
UNLIKE, SELDOM = 0.3, 0.2

_ENDS = re.compile(rb"(?<=[.!?])(?=\s)|(?<=\n)")


def split_paragraphs(text: bytes) -> list[bytes]:
    """The paragraphs of a text; joined, they are the text."""
    return _ENDS.split(text)


def tune_bands(similarity: float, recall: float = RECALL) -> tuple[int, int]:
    """The fewest (bands, values in a band) that let pairs of ``similarity`` meet with probability ``recall``."""
    for rows in range(1, 40):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - min(similarity, 0.999) ** rows))
        if 1 - (1 - UNLIKE**rows) ** bands <= SELDOM:
            break
    return bands, rows


def band_hashes(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash of the MinHash values of each band of one set."""
    return band_table(shingles, np.zeros(1, np.int64), bands, rows)[0]


def band_table(shingles: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """The band hashes of sets that lie end to end and begin at ``starts``: one row per set."""
    seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64))
    out = np.tile(np.arange(bands, dtype=np.uint64), (len(starts), 1))
    for row in range(rows):
        for band in range(bands):
            least = np.minimum.reduceat(mixed(shingles ^ seeds[band * rows + row]), starts)
            out[:, band] = mixed(out[:, band] * np.uint64(0x9E3779B97F4A7C15) + least)
    return out


def drop_similar_paragraphs(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS,
                            min_words: int = MIN_WORDS, whole_passages: bool = False, passage_words: int = 0) -> DataFrame:
    """``docs`` without paragraphs that nearly repeat an earlier one.

    Paragraphs of fewer than ``min_words`` words stay. Two are alike where their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. Of paragraphs connected by
    likeness, the one with the lowest (doc_id, number in its text) stays. A pair just
    alike enough is found with probability RECALL, closer pairs more surely,
    and equal sets always. ``text`` becomes what stays; ``n_paragraphs`` (before)
    and ``n_dropped`` are added or replaced. Null texts become empty ones.

    With ``whole_passages``, equal words around a dropped paragraph and the one that
    stays go too: short paragraphs, and EDGE_WORDS or more words of the next longer one.
    Stretches of fewer than ``passage_words`` words then stay, so a lone sentence may recur.
    ``n_repeated`` is added: the paragraphs in stretches that other places have too, with those that stay here as the first copy.
    """
    bands, rows = tune_bands(percent / 100)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, pc.binary_length(whole.column(1)), TEXT_BYTES)):
            owners, numbers, lines = [], [], []
            for owner, text in enumerate(utf8(batch.column(1))):
                for number, line in enumerate(split_paragraphs(text)):
                    if len(line.split()) >= max(min_words, 1):
                        owners.append(owner)
                        numbers.append(number)
                        lines.append(line)
            shingles, cuts = shingle_sets(lines, shingle_words)
            names = [xxhash.xxh3_64_intdigest(shingles[a:b].tobytes()) for a, b in pairwise(cuts.tolist())]
            found = band_table(shingles, cuts[:-1], bands, rows) if lines else np.empty((0, bands), np.uint64)
            hashes = pa.ListArray.from_arrays(np.arange(len(lines) + 1, dtype=np.int32) * bands, found.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(numbers, pa.int32()), pa.array(np.array(names, np.uint64).view(np.int64)), hashes],
                names=["_row", "_part", "set", "parts"])

    keyed = with_row_key(docs).select("_row", "text")
    lines = written(keyed.mapInArrow(describe, "_row string, _part int, set bigint, parts array<bigint>"), "paragraphs")
    meeting = meeting_sets(lines.groupBy("set").agg(F.first("parts").alias("parts")))
    wanted = lines.join(hinted(meeting.select("set").distinct()), "set", "left_semi").groupBy("set").agg(F.min(F.struct("_row", "_part")).alias("at"))
    groups = similar_groups(meeting, _shingle_table(keyed, wanted, shingle_words), percent)

    grouped = lines.join(groups.withColumnRenamed("node", "set"), "set", "left").select("_row", "_part", F.coalesce("component", "set").alias("group"))
    place = F.struct(F.substring_index("_row", ":", 1).try_cast("bigint").alias("doc"), "_part", "_row")
    ends = grouped.groupBy("group").agg(F.min(place).alias("kept"), F.max(place).alias("last"), F.count("*").alias("n")).filter("n > 1")
    stays = (F.col("_row") == F.col("kept._row")) & (F.col("_part") == F.col("kept._part"))
    alike = grouped.join(ends, "group").withColumn("stays", stays)
    if whole_passages:
        other = F.when(F.col("stays"), F.col("last")).otherwise(F.col("kept"))
        return _without_passages(docs, keyed, written(alike.select("_row", "_part", "stays", other["_row"].alias("_at"), other["_part"].alias("_at_part")), "repeated"), min_words, passage_words)
    return without_parts(docs, alike.filter("NOT stays").select("_row", "_part"), split_paragraphs, b"", "n_paragraphs")


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _around(parts: list[bytes], number: int, step: int, min_words: int) -> bytes:
    """The text on one side of a paragraph, up to the end of the next one that is not short."""
    end = number + step
    while 0 <= end < len(parts) and len(parts[end].split()) < min_words:
        end += step
    return b"".join(parts[number + 1 : end + 1] if step > 0 else parts[max(end, 0) : number])


def _extend(paragraphs: list[bytes], gone: set[int], edges: dict[tuple[int, int], int], number: int, step: int, other: bytes) -> None:
    """Marks the words next to a dropped paragraph that ``other`` has there too.

    Whole paragraphs join ``gone``; ``edges`` notes how many words the next one
    loses on the side that lies against the way of ``step``.
    """
    beside, at = _words(other)[::step], number + step
    while 0 <= at < len(paragraphs) and at not in gone:
        own = _words(paragraphs[at])[::step]
        equal = next((i for i, (a, b) in enumerate(zip(own, beside)) if a != b), min(len(own), len(beside)))
        if equal < len(own):
            if equal >= EDGE_WORDS:
                edges[at, step] = equal
            return
        if own:
            gone.add(at)
        beside, at = beside[equal:], at + step


def _cut(text: bytes, head: int, tail: int) -> bytes:
    """The text without so many words at its beginning and end."""
    if head + tail >= len(text.split()):
        return b""
    if head:
        text = text[: len(text) - len(text.lstrip())] + text.split(None, head)[-1]
    return text.rsplit(None, tail)[0] + text[len(text.rstrip()) :] if tail else text


def _passages(paragraphs: list[bytes], found: list[dict], passage_words: int) -> list[tuple[list[int], dict[tuple[int, int], int]]]:
    """The long enough stretches of ``found`` paragraphs with the equal words around them.

    Each is the numbers of its paragraphs, and the edges (as in _extend) that it
    cuts off the paragraphs before and after it. Blank lines do not end a stretch.
    """
    alike, edges = {x["_part"] for x in found}, {}
    for x in sorted(found, key=lambda x: x["_part"]):
        _extend(paragraphs, alike, edges, x["_part"], -1, x["before"])
        _extend(paragraphs, alike, edges, x["_part"], 1, x["after"])
    if not alike:
        return []
    sizes = {n: size for n, p in enumerate(paragraphs) if (size := len(p.split()))}
    stretches = [(same, list(numbers)) for same, numbers in groupby(sizes, alike.__contains__)]
    passages = []
    for (_, before), (same, own), (_, after) in zip([(False, [-1]), *stretches], stretches, [*stretches[1:], (False, [-1])], strict=False):
        around = {at: edges[at] for at in ((before[-1], -1), (after[0], 1)) if at in edges}
        if same and sum(sizes[n] for n in own) + sum(around.values()) >= passage_words:
            passages.append((own, around))
    return passages


def _drop(paragraphs: list[bytes], passages: list[tuple[list[int], dict[tuple[int, int], int]]]) -> None:
    """Empties the paragraphs of every passage and cuts its edges off the ones around it."""
    lost = {}
    for own, around in passages:
        lost |= around
        for number in own:
            paragraphs[number] = b""
    for at in {at for at, _ in lost}:
        paragraphs[at] = _cut(paragraphs[at], lost.get((at, 1), 0), lost.get((at, -1), 0))


def _without_passages(docs: DataFrame, keyed: DataFrame, alike: DataFrame, min_words: int, passage_words: int) -> DataFrame:
    """``docs`` without the paragraphs in ``alike`` and the equal words around them, but for those that stay.

    ``alike`` has _row and _part, ``stays``, and in _at and _at_part another place: the one that stays, or for that one the last.
    """
    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for row, text, numbers in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                own = split_paragraphs(text)
                rows += [(row, n, _around(own, n, -1, min_words), _around(own, n, 1, min_words)) for n in numbers]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.string(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["_at", "_at_part", "before", "after"])

    def rebuild(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, sizes, dropped, repeated = [], [], [], []
        for text, found in zip(utf8(batch.column("text")), batch.column("_alike").to_pylist(), strict=True):
            own, found = split_paragraphs(text), found or []
            gone = _passages(own, [x for x in found if not x["stays"]], passage_words)
            everywhere = _passages(own, found, passage_words) if any(x["stays"] for x in found) else gone
            sizes.append(len(own))
            dropped.append(sum(len(numbers) for numbers, _ in gone))
            repeated.append(sum(len(numbers) for numbers, _ in everywhere))
            _drop(own, gone)
            texts.append(b"".join(own))
        return [pa.array(texts, pa.binary()).cast(pa.string()), *(pa.array(x, pa.int64()) for x in (sizes, dropped, repeated))]

    places = alike.groupBy(F.col("_at").alias("_row")).agg(F.collect_set("_at_part").alias("numbers"))
    staying = keyed.join(places, "_row").select("_row", "text", "numbers").mapInArrow(surround, "_at string, _at_part int, before binary, after binary")
    beside = hinted(staying.dropDuplicates(["_at", "_at_part"]), SENT_TEXTS)
    by_row = alike.distinct().join(beside, ["_at", "_at_part"]).groupBy("_row").agg(F.collect_list(F.struct("_part", "stays", "before", "after")).alias("_alike"))
    counts = ["n_paragraphs", "n_dropped", "n_repeated"]
    result = add_columns(with_row_key(docs).join(by_row, "_row", "left"), rebuild, "text string, n_paragraphs bigint, n_dropped bigint, n_repeated bigint")
    return result.select(*(c for c in docs.columns if c not in counts), *counts)


def _shingle_table(keyed: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The shingles of the sets in ``wanted`` (set, at: row and number of a paragraph that has it)."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            names, found = [], []
            for text, own in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                lines = split_paragraphs(text)
                for line in own:
                    names.append(line["set"])
                    found.append(shingle_set(lines[line["_part"]], size).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["set", "shingles"])

    places = wanted.select("at._row", F.struct("at._part", "set").alias("line")).groupBy("_row").agg(F.collect_list("line").alias("lines"))
    texts = keyed.join(hinted(places), "_row").select("text", "lines")
    # Rows that are equal in id and text give the same sets again.
    return written(texts.mapInArrow(shingles, "set bigint, shingles array<bigint>").dropDuplicates(["set"]), "shingle-sets")
