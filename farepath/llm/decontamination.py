"""Finding benchmark passages in documents.

The word windows of all benchmark texts form one Aho-Corasick automaton, which
reads each document once. Its letters are whole words, lower-cased and numbered,
so it has at most ten nodes for each word of the benchmark; hits are mapped back
to places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farepath.llm.frames import utf8

WINDOW = 10

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_NORMAL = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")


def normal_words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(_NORMAL).split()


def item_windows(items: Iterable[tuple[str | None, bytes]], size: int) -> tuple[dict[bytes, int], dict[tuple[int, ...], list[str]]]:
    """A number from 1 for each word of the items, and each window of ``size`` words, as numbers, with the ids of its items."""
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set] = {}
    for item, text in items:
        words = tuple(numbers.setdefault(w, len(numbers) + 1) for w in normal_words(text))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            found.setdefault(words[i : i + size], set()).add(item)
    return numbers, {w: sorted(i for i in ids if i is not None) for w, ids in found.items()}


def _spans(text: bytes, hit: set[int]) -> list[dict]:
    """Runs of hit words as character offsets [start, end) of the original text."""
    spans: list[list[int]] = []
    last = -2
    for n, word in enumerate(_WORD.finditer(text)):
        if n in hit:
            if n == last + 1:
                spans[-1][1] = word.end()
            else:
                spans.append([word.start(), word.end()])
            last = n
    out, at, chars = [], 0, 0
    for span in spans:
        places = []
        for byte in span:
            chars += len(text[at:byte].decode())
            at = byte
            places.append(chars)
        out.append({"start": places[0], "end": places[1]})
    return out


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the benchmark text found in them.

    A benchmark row (item_id, text) occurs where ``window`` of its consecutive
    words do; a text of fewer words must occur whole, and one without words
    never does. Added or replaced: ``n_words``, ``n_hit`` (words inside any
    occurrence), ``item_ids`` (sorted strings; rows without an id mark words but
    are not named) and ``spans`` (character offsets of the hit runs). A null
    text has no words.

    Every executor holds the whole benchmark, so it has to be a set of test
    items, not another corpus.
    """
    rows = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    shared = docs.sparkSession.sparkContext.broadcast(item_windows(((r[0], (r[1] or "").encode()) for r in rows), window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, windows = shared.value
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, items in windows.items():
            automaton.add_word(words, (len(words), items))
        automaton.make_automaton()
        for batch in batches:
            added = [_found(text, numbers, automaton if windows else None) for text in utf8(batch.column(batch.schema.get_field_index("text")))]
            columns = list(zip(*added, strict=True)) or [()] * len(new.fields)
            kept = [batch.column(batch.schema.get_field_index(n)) for n in names]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=schema.names)

    new = T.StructType.fromDDL("n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start: int, end: int>>")
    types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
    kept_fields = [f for f in docs.schema.fields if f.name not in new.names]
    names = [f.name for f in kept_fields]
    schema = T.StructType(kept_fields + new.fields)
    return docs.mapInArrow(run, schema)


def _found(text: bytes, numbers: dict[bytes, int], automaton: ahocorasick.Automaton | None) -> tuple[int, int, list[str], list[dict]]:
    """Words of a text, hit words, items found and spans; words that no item has are 0 to the automaton."""
    words = tuple(numbers.get(w, 0) for w in normal_words(text))
    hit: set[int] = set()
    ids: set[str] = set()
    if automaton and words:
        for end, (n, items) in automaton.iter(words):
            hit.update(range(end + 1 - n, end + 1))
            ids.update(items)
    return len(words), len(hit), sorted(ids), _spans(text, hit) if hit else []
