"""Near duplicates by bottom-k sketches.

One hash function orders all shingles, and a document's sketch keeps its ``SKETCH`` smallest ones.
Documents with equal shingle sets are one node from the start.  Two sets that are similar enough share
at least ``SHARED`` values of their union's sketch (with a chance of about 3 in 100 million to miss), so a pair must
meet in the inverted list of one of its rarest values: a passage that thousands of documents
quote makes no candidates unless it makes up most of them.  Pairs from short lists are kept if the
sketch of their union says so, and confirmed on the full sets.  In long lists, which are families of near
copies, the full sets of the members are compared block by block, and a block gives back the few
links that connect its members instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import semi_join_small
from ..session import checkpoint_root
from ..sources.tables import table_path
from .arrow_text import shingles, slices, split_words, word_hashes
from .components import connected_components
from .dropping import numbered, one_of_each, texts_by_row

PERCENT = 75
SKETCH = 32
SHARED = 10
# What the union's sketch must show before the full sets are compared.
LEAST_ESTIMATE = SHARED / SKETCH

SHORT_LIST = 12
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 1_000_000
COLUMNS_AT_ONCE = 1024


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted different shingles of each text, as signed numbers."""
    bounds, codes, vocabulary = split_words(texts)
    edges, hashes = shingles(bounds, word_hashes(vocabulary)[codes])
    hashes = hashes.view(np.int64)
    return (np.unique(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:]))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and shingles (binary, sorted 64-bit hashes) of each document."""
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = pa.array([s.tobytes() for s in _sets(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), sets], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, shingles binary")


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets) and sketch of each document."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("sketch", pa.list_(pa.int64()))])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), s[:SKETCH]) for s in _sets(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *(pa.array(c, f.type) for c, f in zip(zip(*sets), list(schema)[1:]))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id bigint, n_shingles bigint, set_id binary, sketch array<bigint>")


def _inverted_lists(nodes: DataFrame) -> DataFrame:
    """Rows (value, node, n_shingles, members, total): lists of two or more nodes under their rarest values."""
    held = nodes.select("node", "n_shingles", F.explode("sketch").alias("value"))
    shared = held.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    held = held.join(shared, "value")
    # Values that no other node holds are rarer than all these, and make no list.
    by_node = Window.partitionBy("node")
    kept = F.least("n_shingles", F.lit(SKETCH))
    alone = kept - F.count("*").over(by_node)
    nth = F.row_number().over(by_node.orderBy("holders", "value"))
    least_shared = F.least(F.lit(SHARED), F.ceil(kept * PERCENT / 100))
    rare = held.withColumn("rank", nth + alone).where(F.col("rank") <= kept - least_shared + 1).select("value", "node", "n_shingles")
    sizes = rare.groupBy("value").agg(
        F.count("*").alias("members"), F.sum("n_shingles").alias("total"), F.min("node").alias("first"), F.bit_xor(F.xxhash64("node")).alias("all")
    )
    # Lists with the same members lead to the same links, so one of them is enough.
    sizes = sizes.where("members > 1").groupBy("members", "total", "first", "all").agg(F.min("value").alias("value")).drop("first", "all")
    return rare.join(sizes, "value").checkpoint()


def _candidates(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of the short lists that may be similar by size and by the sketch of their union."""
    short = lists.where(F.col("members") <= SHORT_LIST)
    one = short.select("value", F.col("node").alias("a"), F.col("n_shingles").alias("n"))
    other = short.select("value", F.col("node").alias("b"), F.col("n_shingles").alias("m"))
    sized = 100 * F.least("n", "m") >= PERCENT * F.greatest("n", "m")
    pairs = one.join(other, "value").where((F.col("a") < F.col("b")) & sized).select("a", "b").distinct()
    sketch = nodes.select("node", "sketch")
    pairs = pairs.join(sketch.withColumnsRenamed({"node": "a", "sketch": "x"}), "a").join(sketch.withColumnsRenamed({"node": "b", "sketch": "y"}), "b")
    union = F.slice(F.array_sort(F.array_union("x", "y")), 1, SKETCH)
    in_both = F.size(F.array_intersect(F.array_intersect("x", "y"), union))
    return pairs.where(in_both >= LEAST_ESTIMATE * F.size(union)).select("a", "b")


def links_among(nodes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the members of a block as all its similar pairs would."""
    sizes = np.array([len(s) for s in sets])
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    often = np.bincount(columns) > 1
    rows, columns = rows[often[columns]], (np.cumsum(often) - 1)[columns[often[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(often.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(columns, [start, start + COLUMNS_AT_ONCE])
        holds = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        holds[rows[a:b], columns[a:b] - start] = 1
        common += holds @ holds.T
    links, reached = [], np.zeros(len(sets), bool)
    for first in range(len(sets)):
        border = [] if reached[first] else [first]
        reached[first] = True
        while border:
            at = border.pop()
            shared = common[at].astype(np.int64)
            new = np.flatnonzero((100 * shared >= PERCENT * (sizes[at] + sizes - shared)) & ~reached)
            reached[new] = True
            border += new.tolist()
            links += [(int(nodes[at]), int(nodes[k])) for k in new]
    return links


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar."""
    one, other = (sets.withColumnsRenamed({"node": side, "shingles": f"of_{side}"}) for side in "ab")

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keep = []
            for x, y in zip(batch["of_a"].to_pylist(), batch["of_b"].to_pylist()):
                common = len(np.intersect1d(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), assume_unique=True))
                keep.append(100 * common >= PERCENT * ((len(x) + len(y)) // 8 - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(one, "a").join(other, "b").mapInArrow(similar, "a bigint, b bigint")


def _links_in_long_lists(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect the members of long lists, found for every two blocks of a list."""
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    placed = (
        lists.where(F.col("members") > SHORT_LIST)
        .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
        .select("node", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def compare(block: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.int64) for s in block["shingles"].to_pylist()]
        links = links_among(block["node"].to_numpy(), sets)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return placed.join(sets, "node").groupBy("value", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of 5-word shingles have a Jaccard similarity of 0.75 or more; a
    text with fewer words is one shingle, and null or blank texts are linked with nothing.
    component_id is the smallest doc_id that links lead to, and that document is kept.  Rows that
    repeat an id may share their links; rows without an id have none.
    """
    checkpoint_root(docs.sparkSession)
    all_sets = sketches(docs).checkpoint()
    filled = all_sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = filled.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")).checkpoint()
    lists = _inverted_lists(nodes)
    pairs = _candidates(lists, nodes).checkpoint()
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(lists.where(F.col("members") > SHORT_LIST).select("node")).distinct().checkpoint()
    # Few documents need their full sets, so their ids go to the texts and the texts stay in place.
    sets = shingle_sets(semi_join_small(docs.select("doc_id", "text"), wanted, "doc_id")).withColumnRenamed("doc_id", "node").checkpoint()
    links = _confirmed(pairs, sets).unionByName(_links_in_long_lists(lists, sets))
    found = connected_components(links)
    members = all_sets.join(nodes.select("set_id", "node"), "set_id", "left").join(found, "node", "left")
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.coalesce("component", "node", "doc_id")).otherwise(F.col("doc_id"))
    return members.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, as_stored: bool = False) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    ``as_stored`` says that ``docs`` are the unchanged rows of Parquet files, which saves a copy of them.
    """
    rows = numbered(docs, as_stored)
    return one_of_each(rows, near_duplicates(texts_by_row(rows)).select(F.col("doc_id").alias("row"), F.col("component_id").alias("same")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
