"""How two tokenizers cut the same texts: shared cuts, linked tokens and their counts over a corpus.

A byte-level vocabulary (A) and a piece vocabulary (B) each tile a text with
tokens. Offsets where tokens of both end cut the text into groups, and two
tokens are linked where their bytes overlap. Ids are flattened into Arrow
arrays, running sums of token lengths give their ends, and an outer join on
those ends yields every link. Tasks count linked id pairs, and Spark adds up
their counts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farepath.llm.bpe import _byte_characters
from farepath.llm.frames import discard, parts, written

#: Bytes of text, or of ids, that are worked on at a time; a longer text is a part of its own.
PART = 500_000
#: Counted pairs that a task holds before it passes them on.
HELD_PAIRS = 1_000_000
#: Counted pairs that are sent to every executor at a time, 17 bytes each; more take several passes.
SENT_PAIRS = 4_000_000

# The split that byte-level vocabularies of this kind use.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_B_SHIFT = 32


@dataclass(frozen=True)
class TokenizerFiles:
    """Contents of a byte-level BPE vocabulary (JSON) and of a piece model, as sent to the executors."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, byte_level: str, pieces: str) -> TokenizerFiles:
        with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
            return cls(a.read(), b.read())


@dataclass(frozen=True)
class _Side:
    """One tokenizer: its encoder, from texts to lists of ids, and the bytes and lengths of its tokens by id."""

    ids_of: Callable[[list[str]], list]
    token_bytes: pa.Array
    lengths: pa.Array

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        found = self.ids_of(texts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes

    def id_type(self) -> np.dtype:
        """The narrowest type that holds all ids."""
        return np.dtype(np.uint16 if len(self.lengths) <= 1 << 16 else np.uint32)

    def gives_back(self, ids: np.ndarray, sizes: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Which texts, with a space before them, equal the joined bytes of their tokens."""
        joined = self.token_bytes.take(pa.array(ids))
        ends = np.frombuffer(joined.buffers()[1], np.int64, len(ids) + 1)[np.concatenate([[0], np.cumsum(sizes)])]
        data = memoryview(joined.buffers()[2] or b"").cast("B")
        return np.array([data[a:b] == b" " + t for a, b, t in zip(ends[:-1], ends[1:], texts, strict=True)], bool)


def _side(ids_of: Callable[[list[str]], list], tokens: list[bytes]) -> _Side:
    return _Side(ids_of, pa.array(tokens, pa.large_binary()), pa.array([len(t) for t in tokens], pa.int64()))


@lru_cache(1)
def _sides(files: TokenizerFiles) -> tuple[_Side, _Side]:
    model = json.loads(files.byte_level)
    own = {c: i for i, c in enumerate(_byte_characters())}
    special = {t["id"] for t in model["added_tokens"] if t["special"]}
    names = {i: t for t, i in model["model"]["vocab"].items() if i not in special}
    a_bytes = [bytes(own[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
    # Ids follow the order of merges in such vocabularies, so they serve as ranks.
    a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks={t: i for i, t in enumerate(a_bytes) if t}, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else b"" if b.is_control(i) or b.is_unknown(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return (_side(lambda texts: [a.encode_ordinary(" " + t) for t in texts], a_bytes),
            _side(lambda texts: b.encode(texts, num_threads=1), b_bytes))


def _packed(ids: np.ndarray, sizes: np.ndarray, kept: np.ndarray, side: _Side) -> pa.Array:
    """The ids of each text as bytes, two for an id where the vocabulary allows; none where a text is not kept."""
    width = side.id_type()
    offsets = np.concatenate([[0], np.cumsum(sizes * kept * width.itemsize)]).astype(np.int32)
    flat = (ids if kept.all() else ids[np.repeat(kept, sizes)]).astype(width)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


def _unpacked(packed: pa.Array, side: _Side) -> pa.Array:
    """Lists of ids from their bytes."""
    width = side.id_type()
    offsets = np.frombuffer(packed.buffers()[1], np.int32, len(packed) + 1, packed.offset * 4)
    flat = np.frombuffer(packed.buffers()[2] or b"", width, (offsets[-1] - offsets[0]) // width.itemsize, offsets[0])
    return pa.ListArray.from_arrays((offsets - offsets[0]) // width.itemsize, flat.astype(np.int32))


def encode_both(docs: DataFrame, files: TokenizerFiles) -> DataFrame:
    """``docs`` with ``a_ids`` and ``b_ids`` in place of ``text``: the ids of a space and the text, as bytes.

    Strings of special tokens in a text are plain text. Null and empty texts,
    and texts that the tokens of either side do not give back byte for byte,
    have no ids.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("text", "a_ids", "b_ids")]
    schema = T.StructType(kept + T.StructType.fromDDL("a_ids binary, b_ids binary").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _sides(files)
        for whole in batches:
            for part in parts(whole, pc.binary_length(whole.column("text")), PART):
                texts = [t or "" for t in part.column("text").to_pylist()]
                raw = [t.encode() for t in texts]
                both = [side.encode(texts) for side in (a, b)]
                same = np.array([len(t) > 0 for t in raw], bool)
                for side, found in zip((a, b), both, strict=True):
                    same &= side.gives_back(*found, raw)
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *(_packed(*found, same, side) for found, side in zip(both, (a, b), strict=True))], names=schema.names)

    return docs.mapInArrow(run, schema)


@dataclass(frozen=True)
class Links:
    """Links of a batch in text order: id pairs (B in the high bits), the row of each, and which close a group."""

    pair: pa.Array
    row: pa.Array
    closes: pa.Array


def _ends(ids: pa.Array, side: _Side, key: str) -> pa.Table:
    """Flat ids with the offset where each token ends, counted through all rows.

    Both sides of a row have equally many bytes, so an offset stands for the
    row and the place in it.
    """
    flat = pc.list_flatten(ids)
    return pa.table({"end": pc.cumulative_sum(side.lengths.take(flat)), key: pc.cast(flat, pa.int64()), f"row_{key}": pc.list_parent_indices(ids)})


def link_tokens(a_ids: pa.Array, b_ids: pa.Array, files: TokenizerFiles) -> Links:
    """Every overlapping pair of an A and a B token: one for each offset at which either ends."""
    a, b = _sides(files)
    ends = _ends(a_ids, a, "a").join(_ends(b_ids, b, "b"), "end", join_type="full outer", use_threads=False)
    ends = ends.take(pc.sort_indices(ends["end"])).combine_chunks()
    closes = pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"]))
    # A token that does not end here is the one that ends next.
    pair = pc.add(pc.shift_left(pc.fill_null_backward(ends["b"]), pa.scalar(_B_SHIFT, pa.int64())), pc.fill_null_backward(ends["a"]))
    flat = [x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in (pair, pc.coalesce(ends["row_a"], ends["row_b"]), closes)]
    return Links(*flat)


def _token_parts(batches: Iterator[pa.RecordBatch], files: TokenizerFiles) -> Iterator[tuple[pa.RecordBatch, pa.Array, pa.Array]]:
    """Parts of the batches with the ids of both sides as lists."""
    sides = _sides(files)
    for whole in batches:
        for part in parts(whole, pc.binary_length(whole.column("a_ids")), PART):
            yield part, *(_unpacked(part.column(c), side) for c, side in zip(("a_ids", "b_ids"), sides, strict=True))


def pair_counts(tokens: DataFrame, files: TokenizerFiles) -> DataFrame:
    """How many links of the corpus join each pair of ids: columns pair, b, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        rows = 0
        for _, a_ids, b_ids in _token_parts(batches, files):
            links = link_tokens(a_ids, b_ids, files)
            held.append(pa.table({"pair": links.pair}).group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"]))
            rows += len(held[-1])
            if rows > HELD_PAIRS:
                merged = pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])
                held, rows = ([merged], len(merged)) if len(merged) < HELD_PAIRS // 2 else ([], 0)
                if not held:
                    yield from merged.to_batches(max_chunksize=100_000)
        if held:
            merged = pa.concat_tables(held).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])
            yield from merged.to_batches(max_chunksize=100_000)

    found = tokens.select("a_ids", "b_ids").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return found.withColumn("b", F.shiftright("pair", _B_SHIFT).cast("int"))


def _blocks(counts: DataFrame, sent_pairs: int) -> list[tuple[int, int]]:
    """Ranges of B ids with at most ``sent_pairs`` pairs each, or a single id; there are no more rows here than B has ids."""
    blocks: list[tuple[int, int]] = []
    held = 0
    for b, n in sorted(map(tuple, counts.groupBy("b").count().collect())):
        if blocks and held + n <= sent_pairs:
            blocks[-1], held = (blocks[-1][0], b), held + n
        else:
            blocks.append((b, b))
            held = n
    return blocks


def _known(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs in order, their counts, and whether a count is the highest of its B id."""
    block = block.sort_by("pair")
    pair, n = block["pair"].to_numpy(), block["n"].to_numpy()
    starts = np.flatnonzero(np.diff(pair >> _B_SHIFT, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(n, starts), np.diff(starts, append=len(n)))
    return pair, n, n == highest


def _score(known: tuple[np.ndarray, np.ndarray, np.ndarray], links: Links, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row: links that are the most frequent of their B id, and the sum of all links' counts."""
    pairs, counts, best = known
    coded = links.pair.dictionary_encode()
    own = coded.dictionary.to_numpy()
    at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
    met = pairs[at] == own
    codes, row = coded.indices.to_numpy(), links.row.to_numpy()
    n, top = np.where(met, counts[at], 0)[codes], (met & best[at])[codes]
    # Sums stay whole numbers: differences of running sums at the rows' ends.
    ends = np.searchsorted(row, np.arange(rows), side="right")
    return tuple(np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[ends], prepend=0) for x in (top, n))


@lru_cache(1)
def _written_ids(files: TokenizerFiles) -> tuple[pa.Array, int]:
    """Each id in decimal with what follows it: ``,`` or ``|`` after A's, ``,`` or ``;`` after B's."""
    a, b = (len(side.lengths) for side in _sides(files))
    return pa.array([f"{i}{mark}" for size, marks in ((a, ",|"), (b, ",;")) for mark in marks for i in range(size)], pa.large_string()), a


def _groups(a_ids: pa.Array, b_ids: pa.Array, links: Links, files: TokenizerFiles, rows: int) -> pa.Array:
    """The groups of each row as text: A's ids, a bar, B's ids; groups are parted by semicolons."""
    table, a_size = _written_ids(files)
    a, b = _sides(files)
    b_size = len(b.lengths)
    sides = [_ends(a_ids, a, "id"), _ends(b_ids, b, "id")]
    ends_a, ends_b = (t["end"].to_numpy() for t in sides)
    closed = np.intersect1d(ends_a, ends_b, assume_unique=True)
    last_a, last_b = np.searchsorted(ends_a, closed), np.searchsorted(ends_b, closed)
    code_a, code_b = (t["id"].to_numpy().copy() for t in sides)
    code_b += 2 * a_size
    code_a[last_a] += a_size
    code_b[last_b] += b_size
    # A's ids of a group come before B's: each moves up by the other side's ids before it.
    group_a, group_b = (np.searchsorted(closed, e) for e in (ends_a, ends_b))
    out = np.empty(len(code_a) + len(code_b), np.int64)
    out[np.arange(len(code_a)) + np.concatenate([[0], last_b + 1])[group_a]] = code_a
    out[np.arange(len(code_b)) + (last_a + 1)[group_b]] = code_b
    joined = table.take(pa.array(out))
    sizes = sum(pc.fill_null(pc.list_value_length(x), 0).to_numpy(zero_copy_only=False).astype(np.int64) for x in (a_ids, b_ids))
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(out) + 1)[np.concatenate([[0], np.cumsum(sizes)])]
    data = memoryview(joined.buffers()[2] or b"").cast("B")
    return pa.array([str(data[i : max(i, j - 1)], "ascii") for i, j in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())


def _with_links(tokens: DataFrame, known: Broadcast, files: TokenizerFiles, last: bool) -> DataFrame:
    """Adds the block's part to ``n_best`` and ``count_sum``; the last pass replaces the ids by what is told of them."""
    counted = ("n_best", "count_sum")
    kept = [f for f in tokens.schema.fields if f.name not in (*counted, *(("a_ids", "b_ids") if last else ()))]
    more = "n_best bigint, count_sum bigint" + ", n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string" * last
    schema = T.StructType(kept + T.StructType.fromDDL(more).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, a_ids, b_ids in _token_parts(batches, files):
            links = link_tokens(a_ids, b_ids, files)
            new = [part.column(c).to_numpy() + x for c, x in zip(counted, _score(known.value, links, len(part)), strict=True)]
            if last:
                sizes = [pc.list_value_length(x).to_numpy().astype(np.int64) for x in (a_ids, b_ids)]
                closed = np.bincount(links.row.to_numpy()[links.closes.to_numpy(zero_copy_only=False)], minlength=len(part))
                new += [*sizes, closed, sizes[0] + sizes[1] - closed, _groups(a_ids, b_ids, links, files, len(part))]
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *(pa.array(x) for x in new)], names=schema.names)

    return tokens.mapInArrow(run, schema)


def align_tokenizers(docs: DataFrame, files: TokenizerFiles, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """``docs`` with what links the tokens of both vocabularies, in place of ``text``.

    Columns: n_a, n_b (tokens), n_groups (stretches between shared cuts),
    n_links (overlapping token pairs), n_best (links whose id pair is the most
    frequent one of its B id, ties included), count_sum (corpus-wide counts of
    the links' pairs, added up) and groups (``a1,a2|b1;a3|b2,b3``, in text
    order). Columns of these names are replaced. Null, empty and irregular
    texts (see :func:`encode_both`) give zeros and an empty string. Repeated
    rows are counted and returned as often as they occur; an empty table gives
    an empty one.
    """
    own = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    spark = docs.sparkSession
    tokens = written(encode_both(docs.drop(*own), files), "token-pairs")
    counts = written(pair_counts(tokens, files), "pair-counts")
    blocks = _blocks(counts, sent_pairs) or [(0, 0)]
    held, found = tokens, tokens.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for i, (low, high) in enumerate(blocks):
        block = counts.filter(F.col("b").between(low, high)).select("pair", "n").toArrow()
        known = spark.sparkContext.broadcast(_known(block) if len(block) else (np.array([-1]), np.array([0]), np.array([False])))
        found = _with_links(found, known, files, last=i == len(blocks) - 1)
        if i < len(blocks) - 1:
            found = written(found, "token-pairs")
            discard(held)
            held = found
    discard(counts)
    return found
