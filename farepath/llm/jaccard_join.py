"""Joining documents with near-equal sets of word shingles, exactly.

Each set is cut into more parts than two similar sets can differ in, so similar
sets agree in at least one whole part. All sets that agree with one set, the
centre, in a part form a group. A group is kept by what is particular about its
members: the shingles that most members have are its common ground, and a matrix
of the group's other tokens says how many members share each of them. Members
differ from each other exactly where their differences from the common ground
do, so the tokens that a member can share with the rest of its group bound its
similarity to all of them. Only members within that bound are compared, and only
with those that share a rare enough token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from farepath.llm.components import connected_components
from farepath.llm.frames import add_columns, discard, hinted, slices, utf8, written
from farepath.llm.shingles import mixed, shingle_set

SHINGLE_WORDS = 3
PERCENT = 90
#: Sets are cut alike within a class of sizes; each class ends at so many times its start.
CLASS_GROWTH = 1.6


@lru_cache
def _class_bounds() -> np.ndarray:
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(int(bounds[-1] * CLASS_GROWTH) + 1)
    return np.array(bounds)


@lru_cache
def _spare_parts(least: int, differing: int) -> int:
    """How many parts to cut beyond ``differing`` + 1, so that a set of ``least`` elements or more seldom has more empty ones than that."""
    for spare in range(differing + 1):
        parts = differing + 1 + spare
        empty = parts * math.exp(-least / parts)
        if spare >= empty + 3 * math.sqrt(empty):
            break
    return spare


def _schemes(size: int, percent: int) -> list[tuple[int, int, int]]:
    """The ways in which a set of ``size`` is cut: (size class, parts, spare parts)."""
    bounds, found = _class_bounds(), []
    own = int(np.searchsorted(bounds, size, "right")) - 1
    # A smaller partner may lie in the class below and is then cut by that class's number of parts.
    for number in (own, own - 1) if own > 0 and percent * size < 100 * bounds[own] else (own,):
        differing = (100 - percent) * (int(bounds[number + 1]) - 1) // percent
        if size and differing:
            spare = _spare_parts(int(bounds[number]), differing)
            found.append((number, differing + 1 + spare, spare))
    return found


def part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set, of which two sets as similar as ``percent`` share at least one.

    In sets with Jaccard similarity of t or more, at most (1 - t) / t of the
    smaller set's size lies in one set only. With more parts than that, one is
    the same in both. Parts without shingles say little, so spare parts
    are cut, and empty ones count only where a set has more than those.
    """
    found = [np.empty(0, np.uint64)]
    for number, parts, spare in _schemes(len(shingles), percent):
        place = (shingles % np.uint64(parts)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        filled, starts = np.unique(place[order], return_index=True)
        sums = np.zeros(parts, np.uint64)
        sums[filled] = np.add.reduceat(mixed(shingles[order]), starts)
        signatures = mixed(sums + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number << 40))
        found.append(signatures if parts - len(filled) > spare else signatures[filled])
    return np.concatenate(found)


def least_shared(shingles: np.ndarray, percent: int) -> int:
    """How many of its ``part_signatures`` a set shares with any other set as similar as ``percent``, at least.

    Each differing element spoils one part at most; all other parts agree, and
    only empty ones may go uncounted.
    """
    found = []
    for number, parts, spare in _schemes(len(shingles), percent):
        differing = (100 - percent) * min(len(shingles), int(_class_bounds()[number + 1]) - 1) // percent
        empty = parts - len(np.unique(shingles % np.uint64(parts)))
        found.append(parts - differing - min(empty, spare))
    return min(found, default=0)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar."""
    left, right = (sets.select(F.col("set").alias(c), F.col("shingles").alias(f"_{c}")) for c in "ab")
    both = F.size(F.array_intersect("_a", "_b"))
    joined = pairs.join(left, "a").join(right, "b").withColumn("_both", both)
    return joined.filter(100 * F.col("_both") >= percent * (F.size("_a") + F.size("_b") - F.col("_both"))).select("a", "b")


def _shingle_table(docs: DataFrame, keys: DataFrame, size: int) -> DataFrame:
    """The shingles of the sets listed in ``keys`` (set, _text: hash of a text that has the set)."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = [shingle_set(t, size).view(np.int64) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["set", "shingles"])

    texts = docs.select("text", F.xxhash64("text").alias("_text")).join(hinted(keys), "_text").groupBy("set").agg(F.first("text").alias("text"))
    return written(texts.mapInArrow(shingles, "set bigint, shingles array<bigint>"), "shingle-sets")


def link_similar(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For each document its doc_id, ``text_hash`` (xxhash64 of the text), ``n_shingles`` and ``component_id``.

    Documents link where their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more; ``component_id`` is the
    smallest doc_id that links reach. Documents without words, null texts among
    them, have no shingles and link with nothing; a document that reaches no
    doc_id has none. Equal sets are known by a 64-bit hash.
    """
    def describe(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, names, parts, least = [], [], [], []
        for text in utf8(batch.column("text")):
            shingles = shingle_set(text, shingle_words)
            sizes.append(len(shingles))
            names.append(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)) if len(shingles) else None)
            parts.append(part_signatures(shingles, percent).view(np.int64))
            least.append(least_shared(shingles, percent))
        return [pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(parts, pa.list_(pa.int64())), pa.array(least, pa.int32())]

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_text"))
    described = written(add_columns(keyed, describe, "n_shingles bigint, set bigint, parts array<bigint>, least int").drop("text"), "described")

    all_meeting = meeting_sets(described.filter("set IS NOT NULL").groupBy("set").agg(F.first("parts").alias("parts")))
    # The parts take more room than the texts, and nothing needs them any more.
    parted, described = described, written(described.drop("parts"), "set-names")
    discard(parted)
    meeting = sharing_enough(all_meeting, described.filter("set IS NOT NULL").select("set", "least").distinct())
    discard(all_meeting)
    keys = described.join(hinted(meeting.select("set").distinct()), "set", "left_semi").groupBy("set").agg(F.min("_text").alias("_text"))
    tokens = _shingle_table(docs, keys, shingle_words)
    groups = similar_groups(meeting, tokens, percent)
    discard(meeting, tokens)

    named = described.join(groups.withColumnRenamed("node", "set"), "set", "left").select("doc_id", "_text", "n_shingles", F.coalesce("component", "set").alias("_group"))
    lowest = named.filter("_group IS NOT NULL").groupBy("_group").agg(F.min("doc_id").alias("_lowest"))
    return named.join(lowest, "_group", "left").select("doc_id", F.col("_text").alias("text_hash"), "n_shingles", F.coalesce("_lowest", "doc_id").alias("component_id"))


def meeting_sets(sets: DataFrame) -> DataFrame:
    """Sets that share one of their ``parts`` with another set (part, set), and the ``first`` of each part, a partner for the rest."""
    return _shared_parts(sets.select("set", F.explode("parts").alias("part")))


def _shared_parts(members: DataFrame) -> DataFrame:
    """The rows (set, part) whose part several sets have, with the ``first`` of these."""
    same = W.partitionBy("part")
    ends = members.withColumns({"first": F.min("set").over(same), "last": F.max("set").over(same)})
    return written(ends.filter("first <> last").drop("last"), "shared-parts")


def sharing_enough(meeting: DataFrame, least: DataFrame) -> DataFrame:
    """``meeting`` without sets that share fewer parts with all others together than a similar one must share alone.

    ``least`` names that number for each set. Texts that have only a passage in
    common go here, before their shingles are read. What they shared no longer
    counts for the rest, so a second look finds more of them.
    """
    def looked_through(meeting: DataFrame) -> DataFrame:
        enough = meeting.groupBy("set").agg(F.count("*").alias("n")).join(least, "set").filter("n >= least").select("set")
        return _shared_parts(meeting.join(enough, "set", "left_semi").select("set", "part"))

    once = looked_through(meeting)
    twice = looked_through(once)
    discard(once)
    return twice


def _differing(a: str, b: str) -> Column:
    """The elements that only one of two arrays has."""
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def _alike(differing: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets, of these sizes together, are similar with so many elements in only one of them."""
    return (100 + percent) * differing <= (100 - percent) * sizes


def similar_groups(meeting: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Sets connected by similarity (node, component), given which sets meet and the shingles of each (set, shingles)."""
    centres = tokens.select(F.col("set").alias("group"), F.col("shingles").alias("centre"))
    pairs = meeting.filter("first <> set").select(F.col("first").alias("group"), "set").distinct()
    members = written(pairs.join(centres, "group").join(tokens, "set").select(
        "group", "set", F.size("shingles").alias("size"), F.size("centre").alias("centre_size"), _differing("shingles", "centre").alias("differs")), "groups")
    near = _alike(F.size("differs"), F.col("size") + F.col("centre_size"), percent)
    links = written(members.filter(near).select(F.col("group").alias("a"), F.col("set").alias("b")), "links")
    components = connected_components(links)
    more = _links_inside(members, tokens, components, percent)
    discard(members)
    return components if more.isEmpty() else connected_components(links.union(more))


def _links_inside(members: DataFrame, tokens: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar members of each group, beyond those that ``components`` connects already."""
    known = members.join(components.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    unsettled = known.groupBy("group").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    known = written(known.join(hinted(unsettled.select("group", "members")), "group"), "open-groups")

    # Differences from the centre become differences from what most members have.
    usual = (known.select("group", "members", F.explode("differs").alias("token")).groupBy("group", "members", "token").agg(F.count("*").alias("n"))
             .filter("2 * n > members").groupBy("group").agg(F.collect_list("token").alias("usual")))
    own = known.join(usual, "group", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    own = written(own.select("group", "set", "component", "size", _differing("differs", "usual").alias("differs")), "own-differences")
    discard(known)

    links = _close_to_usual(own, percent).union(_similar(_sharing_rare_tokens(own, percent), tokens, percent))
    links = written(links.distinct(), "links")
    discard(own)
    return links


def _close_to_usual(own: DataFrame, percent: int) -> DataFrame:
    """Links between members that differ so little from the common ground that they must be similar.

    Each is linked with the closest member of each size, which connects all of them.
    """
    one = own.select("group", "size", F.size("differs").alias("n"), "set", "component")
    closest = one.groupBy("group", "size").agg(F.min(F.struct("n", "set", "component")).alias("to")).select("group", F.col("size").alias("to_size"), "to")
    sure = _alike(F.col("n") + F.col("to.n"), F.col("size") + F.col("to_size"), percent)
    return one.join(closest, "group").filter(sure & (F.col("component") != F.col("to.component"))).select(F.col("set").alias("a"), F.col("to.set").alias("b"))


def _sharing_rare_tokens(own: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members that can only be similar through differences that they share, and share enough as far as the matrix tells."""
    single = own.select("group", "set", "component", "size", F.size("differs").alias("n"), F.explode("differs").alias("token"))
    matrix = single.groupBy("group", "token").agg(F.count("*").alias("sharing")).filter("sharing > 1")
    member = W.partitionBy("group", "set")
    placed = single.join(matrix, ["group", "token"], "left").withColumns({
        "place": F.row_number().over(member.orderBy(F.col("sharing").asc_nulls_first(), "token")) - 1, "offered": F.count("sharing").over(member)})
    # A similar set differs in at most this much, so it shares the rest of the differences.
    needed = F.greatest(F.lit(1), F.col("n") - F.floor((100 - percent) * F.col("size") / percent))
    opened = placed.filter(F.col("sharing").isNotNull() & (F.col("offered") >= needed) & (F.col("place") <= F.col("n") - needed))
    opened = written(opened.select("group", "token", "set", "component", "size", "n", "place"), "opened-groups")

    a, b = opened.alias("a"), opened.alias("b")
    total, sizes = F.col("a.n") + F.col("b.n"), F.col("a.size") + F.col("b.size")
    # Tokens are met in ascending order, so the first shared one leaves no more than this to share.
    most = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    same = (F.col("a.group") == F.col("b.group")) & (F.col("a.token") == F.col("b.token")) & (F.col("a.set") < F.col("b.set"))
    open_pair = (F.col("a.component") != F.col("b.component")) & ~_alike(total, sizes, percent) & _alike(total - 2 * most, sizes, percent)
    return a.join(b, same & open_pair).select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()
