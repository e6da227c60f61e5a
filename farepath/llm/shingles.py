"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words in ascending order of their hashes.

    Words are what ASCII white space separates, with A-Z lower-cased. A text of
    fewer words is one shingle, a text without words has none.
    """
    words = text.translate(_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    windows = max(1, len(words) - size + 1) if words else 0
    runs = np.full(windows, min(len(words), size), np.uint64)
    for i in range(min(size, len(words))):
        runs = runs * _ODD + hashes[i : i + windows]
    return np.unique(mixed(runs))


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets of :func:`shingle_set` for many texts at once: all hashes end to end, and where each text's begin and end."""
    found = [t.translate(_LOWER).split() for t in texts]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for own in found for w in own), np.uint64, lengths.sum())
    windows = np.where(lengths > 0, np.maximum(1, lengths - size + 1), 0)
    text = np.repeat(np.arange(len(texts)), windows)
    at = np.arange(len(text)) + np.repeat(np.cumsum(lengths) - lengths - np.cumsum(windows) + windows, windows)
    held = np.minimum(lengths, size)[text]
    runs = held.astype(np.uint64)
    for i in range(size):
        runs = np.where(i < held, runs * _ODD + hashes[np.minimum(at + i, len(hashes) - 1)], runs)
    runs = mixed(runs)
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[first], np.searchsorted(text[first], np.arange(len(texts) + 1))
