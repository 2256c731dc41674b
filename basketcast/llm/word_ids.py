"""Token ids of words, remembered between the batches that a Python worker sees."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .arrow_text import running_sum

REMEMBERED_WORDS = 500_000


class WordIds:
    """Encodes words, each of the first ``limit`` different ones only once, so memory stays bounded.

    The words are kept as one Arrow array, which takes a tenth of the memory of as many Python strings.
    ``encode`` takes a list of words and returns (bounds, ids).
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = REMEMBERED_WORDS):
        self.encode, self.limit = encode, limit
        self.words = pa.array([], pa.string())
        self.bounds, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, lengths, ids): word i, different from all others, has the ids ``ids[starts[i]:starts[i] + lengths[i]]``."""
        known = len(self.words)
        slots = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        unknown = np.flatnonzero(slots < 0)
        new = words.take(pa.array(unknown))
        slots[unknown] = known + np.arange(len(new))
        more, ids = self.encode(new.to_pylist())
        bounds, ids = np.concatenate([self.bounds, self.bounds[-1] + more[1:]]), np.concatenate([self.ids, ids])
        room = min(len(new), self.limit - known)
        if room > 0:
            self.words = pa.concat_arrays([self.words, new.slice(0, room)])
            self.bounds, self.ids = bounds[: known + room + 1].copy(), ids[: bounds[known + room]].copy()
        return bounds[slots], bounds[slots + 1] - bounds[slots], ids


def joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, ids) of lists of ids."""
    bounds = running_sum(np.fromiter(map(len, lists), np.int64, len(lists)))
    return bounds, np.fromiter(chain.from_iterable(lists), np.int32, bounds[-1])
