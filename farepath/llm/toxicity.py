"""Toxicity scores of texts from a sparse logistic model.

The features of a text are hashes of its words, their beginnings, pairs of
neighbouring words and pairs with one word between them. A follow-the-
regularised-leader learner (FTRL-proximal) gives every coordinate its own rate,
and its L1 term leaves most weights at exactly zero, so the model that scores
all texts is a short list of hashes and weights. Only features that are much
more usual in toxic texts take part, so harmless words never add up to a verdict.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farepath.llm.frames import discard, parts, written
from farepath.llm.shingles import mixed

#: How many labelled texts the model is learned from at most.
LEARNING_ROWS = 20_000
#: Toxic texts that must share a feature for it to get a weight.
MIN_TOXIC = 3
#: How much larger than usual the toxic share of a feature's texts must be.
LIFT = 3
#: Characters that words of one family begin with.
STEM = 4
#: Bytes of text whose features are held at a time.
PART = 2_000_000

_WORDS = re.compile(r"\w+").findall
_FILTER_BITS = 20


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit feature hashes of all texts, repeats included, and the number of the text that each is from."""
    words: list[str] = []
    sizes = []
    for text in texts:
        own = _WORDS(text.lower())
        words += own
        sizes.append(len(own))
    row = np.repeat(np.arange(len(texts)), sizes)
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    stem = np.fromiter(map(xxhash.xxh3_64_intdigest, [w[:STEM] for w in words]), np.uint64, len(words))
    hashes, rows = [word, mixed(stem + np.uint64(1))], [row, row]
    for gap in (1, 2):
        same = row[:-gap] == row[gap:]
        hashes.append(mixed(word[:-gap] * np.uint64(2 * gap + 1) + word[gap:])[same])
        rows.append(row[:-gap][same])
    return np.concatenate(hashes), np.concatenate(rows)


@dataclass(frozen=True)
class Model:
    """Ascending feature hashes with their weights, and the weight that every text has."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass
class FtrlProximal:
    """Logistic regression over 0/1 features, one text at a time; coordinate 0 is in every text and not regularised."""

    size: int
    rate: float = 0.3
    smoothing: float = 1.0
    l1: float = 1.0
    l2: float = 1.0

    def __post_init__(self) -> None:
        self.leader, self.squares = np.zeros(self.size), np.zeros(self.size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Weights of the given coordinates: zero until their gradients outweigh the L1 term."""
        leader = self.leader[at]
        free = np.arange(self.size)[at] == 0
        pull = np.where(free, leader, np.sign(leader) * np.maximum(np.abs(leader) - self.l1, 0))
        return -pull / ((self.smoothing + np.sqrt(self.squares[at])) / self.rate + np.where(free, 0, self.l2))

    def learn(self, at: np.ndarray, label: float) -> None:
        """One step on a text with the given coordinates."""
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        before = self.squares[at]
        after = before + error * error
        self.leader[at] += error - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[at] = after


def _frequent_features(texts: DataFrame, min_toxic: int) -> np.ndarray:
    """Features that at least ``min_toxic`` of the toxic texts have, in ascending order."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for whole in batches for p in parts(whole, pc.binary_length(whole.column("_text")), PART)):
            hashes, rows = features(part.column("_text").to_pylist())
            once = pa.table({"feature": hashes.view(np.int64), "row": rows}).group_by(["feature", "row"], use_threads=False).aggregate([])
            yield from once.select(["feature"]).to_batches()

    counts = texts.filter("_toxic = 1").select("_text").mapInArrow(found, "feature bigint").groupBy("feature").count()
    return np.sort(counts.filter(F.col("count") >= min_toxic).select("feature").toArrow()["feature"].to_numpy().view(np.uint64))


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, learning_rows: int = LEARNING_ROWS,
                   min_toxic: int = MIN_TOXIC, passes: int = 5) -> Model:
    """A model learned from at most ``learning_rows`` rows of ``labels`` (doc_id, toxic), those with the lowest hashes of their ids.

    ``learn_from`` is a condition on ``doc_id`` that labels must meet. Rows with
    a null teach nothing. Without toxic texts every text scores low.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("_toxic")).dropna()
    usable = usable if learn_from is None else usable.filter(learn_from)
    own = usable.select(F.col("doc_id").alias("_id"), "_toxic").orderBy(F.xxhash64("_id"), "_id", "_toxic").limit(learning_rows)
    texts = docs.select(F.col("doc_id").alias("_doc"), F.coalesce("text", F.lit("")).alias("_text"))
    sample = written(texts.join(F.broadcast(own), F.col("_doc") == F.col("_id")).select("_id", "_text", "_toxic"), "labelled-texts")
    known = _frequent_features(sample, min_toxic)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for whole in batches for p in parts(whole, pc.binary_length(whole.column("_text")), PART)):
            hashes, rows = features(part.column("_text").to_pylist())
            at = np.searchsorted(shared.value, hashes)
            met = np.append(shared.value, 0)[at] == hashes if len(shared.value) else np.zeros(len(hashes), bool)
            pairs = np.unique(rows[met] * (len(shared.value) + 1) + at[met] + 1)
            row, at = np.divmod(pairs, len(shared.value) + 1)
            lists = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32), at.astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("_id"), part.column("_toxic"), lists], names=["id", "toxic", "at"])

    schema = T.StructType([T.StructField("id", sample.schema["_id"].dataType), *T.StructType.fromDDL("toxic int, at array<int>").fields])
    rows = sample.mapInArrow(coordinates, schema).orderBy(F.xxhash64("id"), "id", "toxic", "at").select("toxic", "at").toArrow().combine_chunks()
    discard(sample)
    learner = FtrlProximal(len(known) + 1)
    toxic = rows["toxic"].to_pylist()
    lists = [np.append(x.values.to_numpy(), 0) for x in rows["at"]]
    if toxic:
        texts_with = [np.bincount(np.concatenate(own), minlength=len(known) + 1) for own in (lists, [at for at, label in zip(lists, toxic, strict=True) if label] or [[0]])]
        telling = texts_with[1] * len(toxic) >= LIFT * sum(toxic) * texts_with[0]
        telling[0] = True
        lists = [at[telling[at]] for at in lists]
    for _ in range(passes):
        for at, label in zip(lists, toxic, strict=True):
            learner.learn(at, label)
    weights = learner.weights()
    kept = weights[1:] != 0
    return Model(known[kept], weights[1:][kept], float(weights[0]) if toxic else -5.0)


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1, by the whole text (a column of that name is replaced).

    Each feature counts once, however often a text has it. Null and empty texts
    score as texts without known features; equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name != "toxicity"]
    schema = T.StructType([*kept, T.StructField("toxicity", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        shift = np.uint64(64 - _FILTER_BITS)
        maybe = np.zeros(1 << _FILTER_BITS, bool)
        maybe[known.hashes >> shift] = True
        for part in (p for whole in batches for p in parts(whole, pc.binary_length(whole.column("text")), PART)):
            hashes, rows = features([t or "" for t in part.column("text").to_pylist()])
            near = maybe[hashes >> shift]
            hashes, rows = hashes[near], rows[near]
            at = np.searchsorted(known.hashes, hashes)
            met = np.append(known.hashes, np.uint64(0))[at] == hashes
            pairs = np.unique(rows[met] * (len(known.hashes) + 1) + at[met])
            row, at = np.divmod(pairs, len(known.hashes) + 1)
            total = np.bincount(row, known.weights[at], len(part)) + known.bias
            score = 1 / (1 + np.exp(-np.clip(total, -700, 700)))
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.array(score)], names=schema.names)

    return docs.mapInArrow(run, schema)
