"""Benchmark items that leaked into documents.

A document is read through windows as long as each item.  A window's SimHash fingerprint is looked up in
an index of the items' fingerprints that is cut into one block more than bits may differ: two
fingerprints within that radius agree in at least one block, so none is missed.  What the index finds is
confirmed by the exact similarity of the two bags of shingles.

A window has similarity 0 to every item with which it shares no shingle, so only windows around
shingles of items of their length are fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .arrow_text import SHINGLE_WORDS, running_sum, shingles, slices, split_words, word_hashes

SIMILARITY = 0.75
BITS = 64
# At similarity 0.75 about 11 of 64 bits differ, with a deviation of 3.
RADIUS = 23

# Items whose index is sent to the executors at once; a larger benchmark takes several passes.
ITEMS_A_PASS = 20_000

LEAKS = "doc_id bigint, item_id bigint, start_word bigint, n_words bigint, similarity double"


def fingerprints(signs: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each start; ``signs`` has running sums of the shingles' bits as -1 or 1."""
    ones = signs[starts + size] - signs[starts] > 0
    return (ones.astype(np.uint64) << np.arange(BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    bits = (hashes[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    return np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(2 * bits.astype(np.int32) - 1, axis=0, dtype=np.int32)])


def bag_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all occurrences of two bags of hashes."""
    keys, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = np.bincount(at[: len(a)], minlength=len(keys)), np.bincount(at[len(a) :], minlength=len(keys))
    return float(np.minimum(one, other).sum() / np.maximum(one, other).sum())


class BlockIndex:
    """Finds the fingerprints within ``RADIUS`` bits by the blocks in which they agree."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        edges = np.linspace(0, BITS, RADIUS + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges[:-1], edges[1:])]
        self.lists = []
        for shift, mask in self.blocks:
            table = np.zeros((int(mask) + 1, len(prints)), bool)
            table[(prints >> shift) & mask, np.arange(len(prints))] = True
            self.lists.append(table)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``prints``, position in the index)."""
        found = np.zeros((len(prints), len(self.prints)), bool)
        for (shift, mask), table in zip(self.blocks, self.lists):
            found |= table[(prints >> shift) & mask]
        one, other = np.nonzero(found)
        close = np.bitwise_count(prints[one] ^ self.prints[other]) <= RADIUS
        return one[close], other[close]


@dataclass(frozen=True)
class Items:
    """The items of one pass: their shingles, in which lengths each occurs, and an index for each length in shingles."""

    known: np.ndarray
    sizes: dict[int, set[int]]
    by_size: dict[int, tuple[list[int], list[np.ndarray], BlockIndex]]

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> "Items":
        bounds, codes, vocabulary = split_words(pa.array(texts, pa.string()))
        edges, hashes = shingles(bounds, word_hashes(vocabulary)[codes])
        groups: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        for item, a, b in zip(ids, edges[:-1], edges[1:]):
            if b > a:
                of_size = groups.setdefault(int(b - a), ([], []))
                of_size[0].append(item)
                of_size[1].append(hashes[a:b])
        index = {
            size: (items, bags, BlockIndex(np.concatenate([fingerprints(bit_sums(bag), np.array([0]), size) for bag in bags])))
            for size, (items, bags) in groups.items()
        }
        sizes: dict[int, set[int]] = {}
        for size, (_, bags) in groups.items():
            for value in np.concatenate(bags).tolist():
                sizes.setdefault(value, set()).add(size)
        return cls(np.unique(hashes), sizes, index)

    def leaks(self, hashes: np.ndarray, hits: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(item, first shingle, shingles, similarity) of each item's best window; ``hits``: where known shingles are."""
        sums = bit_sums(hashes)
        at_size: dict[int, list[int]] = {}
        for hit in hits.tolist():
            for size in self.sizes[int(hashes[hit])]:
                at_size.setdefault(size, []).append(hit)
        for size, near in at_size.items():
            items, bags, index = self.by_size[size]
            length = min(size, len(hashes))
            starts = np.unique(np.clip(np.array(near)[:, None] - np.arange(length), 0, len(hashes) - length))
            best: dict[int, tuple[float, int]] = {}
            for at, item in zip(*index.near(fingerprints(sums, starts, length))):
                start = int(starts[at])
                likeness = bag_similarity(hashes[start : start + length], bags[item])
                if likeness >= SIMILARITY and likeness > best.get(item, (0.0, 0))[0]:
                    best[item] = (likeness, start)
            for item, (likeness, start) in best.items():
                yield items[item], start, length, likeness


def _found(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, int, int, float]]:
    """(text's position, item, first word, words, similarity) of the items found in each text."""
    bounds, codes, vocabulary = split_words(texts)
    edges, hashes = shingles(bounds, word_hashes(vocabulary)[codes])
    at = np.minimum(np.searchsorted(items.known, hashes), len(items.known) - 1)
    known = items.known[at] == hashes
    before = running_sum(known.astype(np.int64))
    for i in np.flatnonzero(before[edges[1:]] > before[edges[:-1]]).tolist():
        a, b = edges[i], edges[i + 1]
        for item, start, length, likeness in items.leaks(hashes[a:b], np.flatnonzero(known[a:b])):
            yield i, item, start, min(length + SHINGLE_WORDS - 1, int(bounds[i + 1] - bounds[i])), likeness


def _pass(docs: DataFrame, items: Items) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch["doc_id"].to_pylist()
            rows = [dict(zip(schema.names, (ids[i], *leak))) for i, *leak in _found(batch["text"], items)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.select("doc_id", "text").mapInArrow(find, LEAKS)


def _passes(benchmark: DataFrame, items_a_pass: int) -> Iterator[Items]:
    """The benchmark's items, as many at once as one pass over the documents looks for."""
    benchmark = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    passes = -(-benchmark.count() // items_a_pass)
    for k in range(passes):
        some = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        items = Items.of([r["item_id"] for r in some], [r["text"] for r in some])
        if len(items.known):
            yield items


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, items_a_pass: int = ITEMS_A_PASS) -> DataFrame:
    """Rows (doc_id, item_id, start_word, n_words, similarity): items found in documents, at their best window.

    Shingles have five words; an item or document with fewer words has one shingle of all its words.
    Null and empty texts on either side match nothing; an item that is listed twice is found twice.
    """
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for items in _passes(benchmark, items_a_pass):
        found = found.unionByName(_pass(docs, items))
    return found


def _without(docs: DataFrame, items: Items) -> DataFrame:
    def clean(texts: pa.Array) -> pa.Array:
        kept, start = np.ones(len(texts), bool), 0
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            for i, *_ in _found(part["text"], items):
                kept[start + i] = False
            start += part.num_rows
        return pa.array(kept)

    return docs.where(F.arrow_udf(clean, "boolean")("text"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, items_a_pass: int = ITEMS_A_PASS) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns."""
    for items in _passes(benchmark, items_a_pass):
        docs = _without(docs, items)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items leaked into which documents."""
    docs, benchmark = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark"))
    return benchmark_leaks(docs, benchmark)
