"""Byte-pair encoding of whole tables with a word vocabulary, and decoding.

Words repeat far more often than texts do, so each Python worker keeps the ids
of the words it has met and only new words are merged. New words of a batch are
laid end to end and merged together: an index maps each adjacent pair to all of
its positions, the pairs' ranks are applied in ascending order, and each merge
updates the lists of the pairs that it touches.

The results equal those of the ``tokenizers`` library for files with this
normaliser and splitter: NFC, lower case, words without white space, byte-level
symbols, an end-of-word mark and no decoder.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from farepath.llm.frames import add_columns

#: Words whose ids a worker keeps at most; later ones are encoded again in each batch.
KEPT_WORDS = 100_000
#: Texts whose ids are put together at a time.
TEXTS = 500
#: Opens the names of special tokens among the words; no word holds these two characters.
MARK = "\n\x1c"


def _of(kind: str) -> str:
    """Latin characters of a Unicode category, for a regular expression's set."""
    return "".join(re.escape(chr(c)) for c in range(0x180) if unicodedata.category(chr(c))[0] == kind)


# Splits Latin text as the vocabulary's own splitter does. Other text goes through the library's splitter.
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_of('L')}]+|[{_of('N')}]|[^\\s{_of('L')}{_of('N')}]+")
_NOT_LATIN = re.compile("[^\x00-\x1b\x20-\u012f\u0131-\u017f]")
_NOT_LATIN_RE2 = r"[^\x00-\x1b\x20-\x{12f}\x{131}-\x{17f}]"


@lru_cache
def _byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return [chr(b) if b in own else chr(256 + rest.index(b)) for b in range(256)]


class WordEncoder:
    """Ids of texts under a vocabulary file's content; words are encoded by the library."""

    #: The library is slow on single words, so more of them are kept than KEPT_WORDS.
    kept_words = 400_000

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.splits = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as little-endian 32-bit integers."""
        spell, encode = dict(enumerate(_byte_characters())), self.tokenizer.model.tokenize
        # ASCII letters stand for themselves.
        spelled = (p.decode() if p.isalpha() else p.decode("latin-1").translate(spell) for p in pieces)
        return [array("I", [t.id for t in encode(p)]).tobytes() for p in spelled]

    def _words(self, text: str) -> list[str]:
        """The words of a text that may hold special tokens or more than Latin characters."""
        words = []
        for n, part in enumerate(self.splits.split(text) if self.splits else [text]):
            if n % 2:
                words.append(MARK + part)
            elif _NOT_LATIN.search(part):
                normal = self.tokenizer.normalizer.normalize_str(part)
                words += [normal[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
            else:
                words += part.lower().split()
        return words

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each of the distinct words, new ones among them kept for later batches."""
        new = [w for w in words if w not in self.known]
        # A word of ASCII letters alone is one piece.
        plain = [w for w in new if w.isascii() and w.isalpha()]
        others = [w for w in new if not (w.isascii() and w.isalpha())]
        parts = [[] if w.startswith(MARK) else [w.encode()] if _NOT_LATIN.search(w) else [p.encode() for p in _PIECES.findall(w)] for w in others]
        pieces = list({*(w.encode() for w in plain), *(p for own in parts for p in own)})
        ids = dict(zip(pieces, self.piece_ids(pieces), strict=True))
        made = {w: ids[w.encode()] for w in plain}
        made |= {w: b"".join([ids[p] for p in own]) for w, own in zip(others, parts, strict=True)}
        made |= {w: np.uint32(self.special[w[2:]]).tobytes() for w in others if w.startswith(MARK)}
        self.known.update(islice(made.items(), max(0, self.kept_words - len(self.known))))
        return [made[w] if w in made else self.known[w] for w in words]

    def _encode_lists(self, texts: pa.ListArray) -> list[pa.ListArray]:
        """The ids of texts given as lists of words."""
        coded = texts.flatten().dictionary_encode()
        found = self._encode_words(coded.dictionary.to_pylist())
        ids, sizes = np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int32, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        number, ends = coded.indices.to_numpy(), texts.offsets.to_numpy() - texts.offsets[0].as_py()
        out = []
        for at in range(0, len(texts), TEXTS):
            rows = ends[at : at + TEXTS + 1]
            own = number[rows[0] : rows[-1]]
            n = sizes[own]
            before = np.append(0, np.cumsum(n))
            place = np.repeat(starts[own] - before[:-1], n) + np.arange(before[-1])
            out.append(pa.ListArray.from_arrays(pa.array(before[rows - rows[0]].astype(np.int32)), pa.array(ids[place])))
        return out

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null has none."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        odd = pc.or_(pc.match_substring_regex(texts, _NOT_LATIN_RE2), pc.match_substring(texts, "<|"))
        plain = pc.utf8_split_whitespace(pc.utf8_lower(texts.filter(pc.invert(odd))))
        others = pa.array(map(self._words, texts.filter(odd).to_pylist()), pa.list_(pa.string()))
        made = pa.concat_arrays([*self._encode_lists(plain), *self._encode_lists(others), pa.array([], pa.list_(pa.int32()))])
        if not len(others):
            return made
        order = np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable")
        return made.take(pa.array(np.argsort(order)))


class PairIndexEncoder(WordEncoder):
    """As WordEncoder, with words merged here through an index of pair positions."""

    kept_words = KEPT_WORDS

    def __init__(self, content: str):
        super().__init__(content)
        model = json.loads(content)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.inner = np.array([vocab[c] for c in _byte_characters()], np.int64)
        self.last = np.array([vocab[c + end] for c in _byte_characters()], np.int64)
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        self.left, self.right, self.made = np.array(merges, np.int64).T
        self.size = len(vocab) + 1
        keys = self.left * self.size + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _ranks(self, symbols: np.ndarray, at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The merge rank of the pair that begins at each position, or -1."""
        pairs = symbols[at] * self.size + symbols[after[at]]
        near = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[near] == pairs, self.order[near], -1)

    def piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        if not pieces:
            return []
        text = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        n = len(text)
        symbols = np.append(self.inner[text], -1)  # position n stands for "no neighbour"
        symbols[ends - 1] = self.last[text[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[np.append(0, ends[:-1])] = n

        ranks = self._ranks(symbols, np.arange(n), after)
        order = np.argsort(ranks, kind="stable")
        active, starts = np.unique(ranks[order], return_index=True)
        index = {r: p for r, p in zip(active.tolist(), np.split(order, starts[1:]), strict=True) if r >= 0}
        added: dict[int, list[int]] = {}  # positions of pairs that merges have made
        waiting = list(index)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            a, b = self.left[rank], self.right[rank]
            at = index.pop(rank, None)  # in ascending order
            if (later := added.pop(rank, None)) is not None:
                at = np.unique(later if at is None else np.append(at, later))
            following = after[at]
            still = (symbols[at] == a) & (symbols[following] == b)
            at, following = at[still], following[still]
            if a == b and len(at) > 1:  # in a run such as "aaa", every second pair is taken, from the left
                number = np.arange(len(at))
                opens = np.append(True, at[1:] != following[:-1])
                taken = (number - np.maximum.accumulate(np.where(opens, number, 0))) % 2 == 0
                at, following = at[taken], following[taken]
            if not len(at):
                continue
            symbols[at] = self.made[rank]
            symbols[following] = -1
            beyond = after[following]
            after[at] = beyond
            before[beyond] = at
            touched = np.hstack([before[at], at])
            touched = touched[touched < n]
            ranks = self._ranks(symbols, touched, after)
            for r, p in zip(ranks.tolist(), touched.tolist(), strict=True):
                if r >= 0:
                    if r in added:
                        added[r].append(p)
                    else:
                        added[r] = [p]
                        if r not in index:
                            heapq.heappush(waiting, r)
        alive = symbols[:n] >= 0
        ids = symbols[:n][alive].astype("<u4").tobytes()
        cuts = [0, *(np.cumsum(alive)[ends - 1] * 4).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=2)
def encoder(kind: type[WordEncoder], content: str) -> WordEncoder:
    """One encoder for each vocabulary and Python worker."""
    return kind(content)


def read_vocabulary(path: str) -> str:
    """The content of a vocabulary file, as the functions here take it."""
    return Path(path).read_text(encoding="utf-8")


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``ids array<int>``, the token ids of each whole text; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def ids(batch: pa.RecordBatch) -> list[pa.Array]:
        return [encoder(PairIndexEncoder, shared.value).encode(batch.column("text"))]

    return add_columns(docs, ids, "ids array<int>")


def decode_ids(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with ``decoded``: the spellings of ``ids`` joined by spaces, special tokens included.

    Ids outside the vocabulary are left out; null ids give an empty text.
    """
    content = json.loads(vocabulary)
    spelled = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    shared = tokens.sparkSession.sparkContext.broadcast({i: t for t, i in spelled.items()})

    def decoded(batch: pa.RecordBatch) -> list[pa.Array]:
        spelling = shared.value
        texts = []
        for ids in batch.column("ids"):
            own = ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else []
            texts.append(" ".join([spelling[i] for i in own if i in spelling]))
        return [pa.array(texts, pa.string())]

    return add_columns(tokens, decoded, "decoded string")
