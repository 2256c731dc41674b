"""Exact duplicates by sorting content.

Texts are range-partitioned and sorted, so equal ones become neighbours and each text is compared in
full with the one before it.  Splitters are sampled from the beginnings of texts, a hash of the rest and
the identifier: they stay small however long texts are, and a text that fills a third of the
table is spread over many partitions.  Runs that reach a partition's edge are joined with those of the
neighbouring partitions afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import table_path
from .arrow_text import slices
from .dropping import numbered, one_of_each, texts_by_row

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SPLITTER_CHARS = 32

RUNS = "doc_id bigint, part int, edge boolean, keep_id bigint, group_size bigint, text_sha256 string"
_RUNS = pa.schema(
    [("doc_id", pa.int64()), ("part", pa.int32()), ("edge", pa.bool_()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string())]
)


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours in one sorted partition; the first and the last run are edges."""
    part = TaskContext.get().partitionId()
    text: bytes | None = None
    ids: list[pa.Array] = []
    edge = True

    def closed(last: bool) -> pa.RecordBatch:
        members = pa.concat_arrays(ids)
        n = len(members)
        row = (part, edge or last, members[0].as_py(), n, hashlib.sha256(text).hexdigest())
        return pa.RecordBatch.from_arrays([members, *(pa.repeat(pa.scalar(v, f.type), n) for v, f in zip(row, list(_RUNS)[1:]))], schema=_RUNS)

    for batch in slices(batches):
        texts, members = batch["text"].cast(pa.binary()), batch["doc_id"].cast(pa.int64())
        new = np.flatnonzero(pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)) + 1
        out = []
        for start, end in zip([0, *new], [*new, len(texts)]):
            value = texts[int(start)].as_py()
            if value != text:
                if ids:
                    out.append(closed(False))
                    edge = False
                text, ids = value, []
            ids.append(members.slice(int(start), int(end - start)))
        if out:
            yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
    if ids:
        yield closed(True)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after each run of white space becomes one space; null and empty
    texts are equal.  Of equal texts the smallest doc_id stays.  Rows that repeat both id and text
    count in group_size and share ``kept``.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    start, rest, doc_id = F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text"), F.col("doc_id").asc_nulls_last()
    runs = rows.repartitionByRange(start, rest, doc_id).sortWithinPartitions(start, rest, "text", doc_id).mapInArrow(_runs, RUNS).checkpoint()
    # At most two edge runs per partition: few enough to broadcast at any input size.
    edges = (
        runs.where("edge")
        .groupBy("part", "text_sha256")
        .agg(F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
        .groupBy("text_sha256")
        .agg(F.min("keep_id").alias("first_id"), F.sum("group_size").alias("all_rows"))
        .withColumn("edge", F.lit(True))
    )
    keep_id, size = F.coalesce("first_id", "keep_id"), F.coalesce("all_rows", "group_size")
    return runs.join(F.broadcast(edges), ["edge", "text_sha256"], "left").select(
        "doc_id", keep_id.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, as_stored: bool = False) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    ``as_stored`` says that ``docs`` are the unchanged rows of Parquet files, which saves a copy of them.
    """
    rows = numbered(docs, as_stored)
    return one_of_each(rows, exact_duplicates(texts_by_row(rows)).select(F.col("doc_id").alias("row"), F.col("keep_id").alias("same")))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact duplicates, and which one of each group stays."""
    return exact_duplicates(spark.read.parquet(table_path(folder, "documents")))


# The same rows in SQL, for texts that a single machine can group.
DOCUMENT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER w AS kept, text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""
