"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Every task divides its vectors into bounded blocks and stores one metric tree per block and part.  The
trees are built once; each round of k-means and the final assignment only descend them.  What leaves a task
in a round are sums and counts per entry, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import new_output_dir
from ..sources.tables import table_path
from .balls import build_tree, nearest_entries
from .vectors import matrix, whole_vectors

PARTS = 16
ENTRIES = 64
ROUNDS = 2
BLOCK_VECTORS = 8192

BLOCKS = "vec_ids array<bigint>, labels array<int>, trees array<binary>"
SUMS = "part int, entry int, position int, total bigint, n bigint"
CODES = "vec_id bigint, label int, code string, error bigint"
_CODES = pa.schema([("vec_id", pa.int64()), ("label", pa.int32()), ("code", pa.string()), ("error", pa.int64())])


def _blocks(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """One row per block of vectors: ids, labels and the tree of each part."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        x = matrix(rows["v"]).astype(np.float64)
        trees = [pickle.dumps(build_tree(part)) for part in np.split(x, parts, axis=1)]
        return pa.RecordBatch.from_pydict(
            {
                "vec_ids": pa.array([rows["vec_id"].to_pylist()], pa.list_(pa.int64())),
                "labels": pa.array([rows["label"].to_pylist()], pa.list_(pa.int32())),
                "trees": pa.array([trees], pa.list_(pa.binary())),
            }
        )

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= BLOCK_VECTORS:
            rows = pa.Table.from_batches(waiting)
            full = rows.num_rows - rows.num_rows % BLOCK_VECTORS
            yield from (block(rows.slice(at, BLOCK_VECTORS)) for at in range(0, full, BLOCK_VECTORS))
            waiting = rows.slice(full).to_batches()
    if sum(b.num_rows for b in waiting):
        yield block(pa.Table.from_batches(waiting))


def _sums(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums and counts of the parts nearest to each entry, over all blocks of the task."""
    parts, entries, width = codebooks.shape
    totals, counts = np.zeros(codebooks.shape), np.zeros((parts, entries), np.int64)
    for batch in batches:
        for trees in batch["trees"]:
            for part, tree in enumerate(trees):
                _, total, count = nearest_entries(pickle.loads(tree.as_py()), codebooks[part])
                totals[part] += total
                counts[part] += count
    part, entry, position = (i.ravel() for i in np.indices(codebooks.shape))
    columns = part.astype(np.int32), entry.astype(np.int32), position.astype(np.int32), totals.ravel().astype(np.int64), np.repeat(counts.ravel(), width)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "position", "total", "n"])


def _codes(batches: Iterable[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each vector's code and its squared distance from what the code stands for."""
    for batch in batches:
        for ids, labels, trees in zip(batch["vec_ids"], batch["labels"], batch["trees"]):
            codes, error = np.zeros((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids))
            for part, stored in enumerate(trees):
                tree = pickle.loads(stored.as_py())
                codes[:, part], _, _ = nearest_entries(tree, codebooks[part])
                error[tree.order] += ((tree.points - codebooks[part][codes[tree.order, part]]) ** 2).sum(1)
            text = codes.tobytes().hex()
            width = 2 * len(codebooks)
            hexed = pa.array([text[at : at + width] for at in range(0, len(text), width)], pa.string())
            yield pa.RecordBatch.from_arrays([ids.values, labels.values, hexed, pa.array(error.astype(np.int64))], schema=_CODES)


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Rows (vec_id, code, error, label_error, codebooks_sha256), one per usable vector of (vec_id, embedding, label).

    Components count as floor(256 * x).  The codebook of each part starts as that part of the vectors with the
    smallest ids.  In each round all parts go to their nearest entry, the lowest on ties, and every entry that was
    used becomes the floor of its parts' mean.  ``code`` gives the final entries, two hex digits a part;
    ``error`` is the squared distance from them, ``label_error`` its sum over the vectors of one label (null is one).
    Vectors that are null, empty or hold null or non-finite components are left out.  With fewer vectors than
    ``entries`` there are fewer entries; repeated rows count each time; an empty table gives an empty result.
    The length of the vectors must be a multiple of ``parts``, and ``entries`` at most 256.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("int").alias("label"))
    first = [row.v for row in whole.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).collect()]
    if not first:
        return spark.createDataFrame([], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
    # Part by part: entries x components.
    codebooks = np.stack(np.split(np.array(first, np.float64), parts, axis=1))
    stored = new_output_dir(spark, "vector_trees")
    whole.mapInArrow(partial(_blocks, parts=parts), BLOCKS).write.parquet(stored)
    blocks = spark.read.parquet(stored)
    for _ in range(rounds):
        sums = blocks.mapInArrow(partial(_sums, codebooks=codebooks), SUMS).groupBy("part", "entry", "position")
        # One row per number in the codebooks.
        for row in sums.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
            codebooks[row.part, row.entry, row.position] = row.total // row.n
    coded = new_output_dir(spark, "vector_codes")
    blocks.mapInArrow(partial(_codes, codebooks=codebooks), CODES).write.parquet(coded)
    codes = spark.read.parquet(coded)
    by_label = bounded_broadcast(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of 16 bytes for all embeddings, with their errors."""
    return vector_codes(spark.read.parquet(table_path(folder, "embeddings")))
