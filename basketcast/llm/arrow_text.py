"""Words and word shingles of Arrow text columns, computed for whole batches at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; only the letters A-Z are lower-cased.  A null text has no words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word positions and hashes of a slice take some 30 times its size for a moment.
SLICE_BYTES = 2 << 20
SHINGLE_WORDS = 5

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give freed memory back to the system, which a Python worker otherwise keeps for as long as it lives."""
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches until each piece holds at most ``max_bytes`` or a single row.

    What a piece needed is released once the next one is asked for.
    """
    for batch in batches:
        todo = [batch]
        while todo:
            part = todo.pop()
            if part.num_rows > 1 and part.nbytes > max_bytes:
                half = part.num_rows // 2
                todo += [part.slice(half), part.slice(0, half)]
            elif part.num_rows:
                yield part
                release_memory()


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return (bounds, codes, vocabulary): text i has the words ``vocabulary[codes[bounds[i]:bounds[i+1]]]``."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten().dictionary_encode()
    codes = flat.indices.to_numpy(zero_copy_only=False)
    real = pc.not_equal(flat.dictionary, "").to_numpy(zero_copy_only=False).astype(bool)[codes]
    before = np.concatenate([[0], np.cumsum(real)])
    return before[lists.offsets.to_numpy()], codes[real], flat.dictionary


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))


def shingles(bounds: np.ndarray, words: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words; a text with fewer words has one shingle of all its words.

    ``words`` holds the word hashes of all texts.  Returns (bounds, hashes) as ``split_words`` does.
    """
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        hashes = (hashes ^ np.where(at + k < ends, padded[k : k + len(words)], np.uint64(k))) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(31)
    first = np.repeat(bounds[:-1], counts)
    full = (at + size <= ends) | (at == first)
    before = np.concatenate([[0], np.cumsum(full)])
    return before[bounds], hashes[full]


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` for each i, one after the other."""
    total = np.cumsum(lengths)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - (total - lengths), lengths)


def running_sum(values: np.ndarray) -> np.ndarray:
    """Sums before each position, and the total at the end."""
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
