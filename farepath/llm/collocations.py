"""Phrases whose words keep company more often than chance would have it.

Texts are parsed prefix-free: wherever two words in a row hash to zero, a new
chunk begins, and the chunk before reaches over those two words. Equal passages
thus give equal chunks wherever they stand, and one dictionary of chunks with
their frequencies replaces the corpus. Phrases are counted inside the distinct
chunks, weighted by those frequencies; a phrase belongs to the chunk that its
first word is not shared by. Longer phrases are only counted where both
shorter ones inside them are frequent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farepath.llm.frames import discard, parts, utf8, written
from farepath.llm.shingles import mixed

#: Words between two triggers, on average.
SPACING = 24
#: Bytes of text that are parsed at a time.
PART = 8_000_000
#: Chunks whose words are counted together in a task.
CHUNKS = 50_000
#: Bits of the filter of frequent phrases for each of them, and in all.
PHRASE_BITS = 16
FILTER_BITS = 28
#: How a text without a language is named.
NO_LANGUAGE = "und"

_CUT = b"\xff"  # no byte of UTF-8
_FOLD = bytes(ord(_CUT) if c in b".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def _chunks(text: bytes, overlap: int, spacing: int) -> Iterator[tuple[str, int]]:
    """Chunks of a text with the number of words that are their own; the rest begins the next chunk."""
    words = text.translate(_FOLD).replace(_CUT, b" \xff ").split()
    words.append(_CUT)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    ends = np.fromiter((w == _CUT for w in words), bool, len(words))
    window = mixed(hashes[:-1] * np.uint64(3) + hashes[1:])
    starts = np.append(window % np.uint64(spacing) == 0, False)
    starts[0] = True
    starts[1:] |= ends[:-1]
    stops = np.flatnonzero(ends)
    at = np.flatnonzero(starts & ~ends)
    stop = stops[np.searchsorted(stops, at)]
    after = np.minimum(np.append(at[1:], len(words)), stop)
    for i, j, k in zip(at.tolist(), after.tolist(), np.minimum(after + overlap, stop).tolist(), strict=True):
        yield b" ".join(words[i:k]).decode(), j - i


def parse_chunks(docs: DataFrame, max_words: int, spacing: int = SPACING) -> DataFrame:
    """The distinct chunks of each language with their frequencies: lang, chunk, own (its first words), n."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for whole in batches for p in parts(whole, pc.binary_length(whole.column("text")), PART)):
            langs, chunks, own = [], [], []
            for lang, text in zip(part.column("lang").to_pylist(), utf8(part.column("text")), strict=True):
                for chunk, n in _chunks(text, max_words - 1, spacing):
                    langs.append(lang)
                    chunks.append(chunk)
                    own.append(n)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.string()), pa.array(own, pa.int32())], names=["lang", "chunk", "own"])

    named = docs.select(F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return named.mapInArrow(parse, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(F.count("*").alias("n"))


def _hashes(lang: pa.Array, words: list[pa.Array]) -> np.ndarray:
    """A 64-bit hash of each language and phrase, from dictionary-coded columns."""
    total = np.zeros(len(lang), np.uint64)
    for column in (lang, *words):
        own = np.fromiter(map(xxhash.xxh3_64_intdigest, column.dictionary.to_pylist()), np.uint64, len(column.dictionary))
        total = mixed(total * np.uint64(5) + own[column.indices.to_numpy()])
    return total


def _filter(frequent: DataFrame, size: int) -> np.ndarray:
    """Bits set at the hashes of the phrases, in 64-bit words; 2**FILTER_BITS bits at most."""
    bits = min(FILTER_BITS, max(12, (PHRASE_BITS * size).bit_length()))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch.column("phrase"), " ")
            columns = [pc.list_element(words, i).dictionary_encode() for i in range(len(words[0]))] if len(batch) else []
            at = _hashes(batch.column("lang").dictionary_encode(), columns) >> np.uint64(64 - bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], names=["word", "bits"])

    set_bits = frequent.select("lang", "phrase").mapInArrow(places, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(1 << (bits - 6), np.uint64)
    found[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
    return found


def _hit(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - (len(known).bit_length() + 5))
    return (known[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) != 0


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold CHUNKS rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= CHUNKS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def count_phrases(chunks: DataFrame, words: int, min_count: int, shorter: Broadcast | None = None) -> DataFrame:
    """Phrases of ``words`` words that occur at least ``min_count`` times in a language: lang, phrase, a.

    ``shorter`` is a filter of the frequent phrases with one word less; a phrase
    is counted only where both of those inside it hit the filter. False hits
    cost time and change no count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            lists = pc.split_pattern(table["chunk"].combine_chunks(), " ")
            lists = lists if isinstance(lists, pa.Array) else lists.combine_chunks()
            flat, row = pc.list_flatten(lists).dictionary_encode(), pc.list_parent_indices(lists).to_numpy()
            sizes = pc.list_value_length(lists).to_numpy()
            place = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
            lang = table["lang"].combine_chunks().dictionary_encode()
            at = np.flatnonzero((place < table["own"].to_numpy()[row]) & (place + words <= sizes[row]))
            if shorter is not None:
                # Hashes of all runs that are one word shorter; runs over a chunk's end are never looked at.
                hashes = _hashes(lang.take(pa.array(row[: len(row) - words + 2])), [flat[i : len(flat) - words + 2 + i] for i in range(words - 1)]) if len(at) else np.empty(0, np.uint64)
                known = _hit(shorter.value, hashes)
                at = at[known[at] & known[at + 1]]
            keys = {f"w{i}": flat.indices.take(pa.array(at + i)) for i in range(words)}
            own = pa.table({"lang": lang.indices.take(pa.array(row[at])), **keys, "n": table["n"].to_numpy()[row[at]]})
            found = own.group_by(["lang", *keys], use_threads=False).aggregate([("n", "sum")]).combine_chunks()
            spelled = [flat.dictionary.take(found[k].combine_chunks()) for k in keys]
            phrases = pc.binary_join_element_wise(*spelled, " ")
            result = pa.table({"lang": lang.dictionary.take(found["lang"].combine_chunks()), "phrase": phrases, "n": found["n_sum"]})
            yield from result.to_batches(max_chunksize=100_000)

    found = chunks.mapInArrow(count, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
    return found.filter(F.col("a") >= min_count)


def _part(first: int | str, length: str) -> str:
    return f"array_join(slice(words, {first}, {length}), ' ')"


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Candidates with the counts l and r of the two parts at their lowest-scoring cut, and that score."""
    cuts = candidates.withColumn("words", F.split("phrase", " ")).selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut").selectExpr(
        "lang", "phrase", "a", "cut", f"{_part(1, 'cut')} AS left_part", f"{_part('cut + 1', 'size(words) - cut')} AS right_part")
    for part, name in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])
    wide = "CAST({} AS DECIMAL(19, 0))"
    score = f"(1000000 * ({wide.format('a')} * {wide.format('a')})) DIV ({wide.format('l')} * {wide.format('r')})"
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.expr(f"min(struct({score} AS score, cut, l, r))").alias("_cut"))
    return lowest.select("lang", "phrase", "a", "_cut.l", "_cut.r", F.col("_cut.score").cast("bigint").alias("score"))


def find_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are what spaces and tabs part, with A-Z lower-cased; phrases of 2 to
    ``max_words`` words do not cross ``.,;:!?`` or line ends. ``a`` counts the
    phrase and ``n`` all words of the language. A phrase is cut in two where
    ``score`` = 1,000,000 a^2 / (l r), rounded down, is lowest (the first such
    cut), with l and r the counts of its parts. A phrase goes if a longer
    frequent one around it has at least ``absorbed_percent`` of its count. Order:
    score, then count, both falling, then the phrase by its bytes.

    A null text is empty, a null language reads ``und``; repeated rows count
    each time. Without frequent phrases the result is empty.
    """
    spark = docs.sparkSession
    chunks = written(parse_chunks(docs, max_words), "text-chunks")
    levels: list[DataFrame] = []
    shorter = None
    for words in range(1, max_words + 1):
        levels.append(written(count_phrases(chunks, words, min_count, shorter), "phrases"))
        if words < max_words:
            shorter = spark.sparkContext.broadcast(_filter(levels[-1], levels[-1].count()))
    total = written(chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("n")), "word-totals")
    discard(chunks)

    counts, candidates = levels[0], levels[1]
    for level in levels[2:]:
        candidates = candidates.union(level)
    counts = counts.union(candidates)
    inside = candidates.withColumn("words", F.split("phrase", " ")).selectExpr("lang", "a", "words", "explode(sequence(2, size(words))) AS length").filter(
        "length < size(words)").selectExpr("lang", "a", "length", "words", "explode(sequence(1, size(words) - length + 1)) AS start").selectExpr(
        "lang", f"{_part('start', 'length')} AS phrase", "a AS around")
    around = inside.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    own = _scored(candidates, counts).join(around, ["lang", "phrase"], "left").filter(F.expr(f"around IS NULL OR 100 * around < {absorbed_percent} * a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
