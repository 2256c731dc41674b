"""Lines that repeat across documents, exactly or with one edit.

Equal lines are one class, known by its earliest occurrence.  For lines that differ by one inserted, deleted
or replaced character, every way to delete one character is written as a hashed key: lines within the
bound share at least one key, and the edit distance confirms what the join of equal keys finds.
Only lines that could have such a partner write keys.  One edit leaves the first or the second half
of a line as it is, so a line needs another one of about its length with which it shares a half.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import semi_join_small
from ..session import checkpoint_root, new_output_dir
from ..sources.tables import table_path
from .arrow_text import slices

# A line may differ in one of so many characters.  In a shorter one an edit is a difference, as between the items of
# a numbered list, so shorter lines must be equal.
CHARS_AN_EDIT = 30
EDITS = 1

_BASE = np.uint64(0x9E3779B97F4A7C15)


def half_keys(line: str) -> list[int]:
    """Keys of which two lines one edit apart share one: a length, and what starts or ends the shorter line."""
    keys: list[int] = []
    if len(line) < CHARS_AN_EDIT:
        return keys
    for length in (len(line) - 1, len(line)):
        half = length // 2
        keys += [xxhash.xxh3_64_intdigest(f"{side}{length} {part}") for side, part in (("<", line[:half]), (">", line[-half:]))]
    return keys


def deletions(line: str) -> np.ndarray:
    """Hashes of the line and of all lines that deleting one character of it gives."""
    points = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(points) - 1, _BASE)]))[::-1]
    whole = np.cumsum(points * powers)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(points[:-1] * powers[1:])])
    return np.unique(np.append(before + (whole[-1] - whole), whole[-1])).view(np.int64)


def _lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, line_no, line_id, halves) of all lines that aren't blank."""
    schema = pa.schema([("doc_id", pa.int64()), ("line_no", pa.int32()), ("line_id", pa.binary()), ("halves", pa.list_(pa.int64()))])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, numbers, digests, halves, ends = [], [], [], [], [0]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                for number, line in enumerate(text.split("\n") if text else ()):
                    if line and not line.isspace():
                        ids.append(doc_id)
                        numbers.append(number)
                        digests.append(xxhash.xxh3_128_digest(line))
                        halves += half_keys(line)
                        ends.append(len(halves))
            keys = pa.array(np.array(halves, np.uint64).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(digests, pa.binary()), lists], schema=schema)

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(rows, "doc_id bigint, line_no int, line_id binary, halves array<bigint>")


def _stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table that several steps read; Parquet takes a fraction of a checkpoint's space."""
    out = new_output_dir(table.sparkSession, name)
    table.write.parquet(out)
    return table.sparkSession.read.parquet(out)


def _near(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The first places of the classes that are one edit away from an earlier one with no such neighbour of its own."""
    halves = classes.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1")
    suspects = halves.join(shared, "half", "left_semi").select("first").distinct()
    in_docs = suspects.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list("first.line_no").alias("numbers")).checkpoint()
    line = F.explode(F.transform("numbers", lambda n: F.struct(n.alias("line_no"), F.get(F.split("text", "\n", -1), n).alias("line"))))
    # Few documents have such lines; up to a bound their ids are sent to the scan of the texts.
    some = semi_join_small(docs.select("doc_id", "text"), in_docs.select("doc_id"), "doc_id")
    lines = some.join(in_docs, "doc_id").select("doc_id", line.alias("at"))
    lines = lines.select(F.struct("doc_id", "at.line_no").alias("first"), "at.line").checkpoint()

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            found = [deletions(line) for line in batch["line"].to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([batch["first"].take(pa.array(rows)), pa.array(np.concatenate(found))], ["first", "key"])

    keyed = lines.mapInArrow(keys, "first struct<doc_id: bigint, line_no: int>, key bigint")
    pairs = keyed.withColumnRenamed("first", "earlier").join(keyed.withColumnRenamed("first", "later"), "key").where("earlier < later")
    pairs = pairs.select("earlier", "later").distinct()
    one, other = (lines.withColumnsRenamed({"first": side, "line": f"{side}_line"}) for side in ("earlier", "later"))
    close = F.levenshtein("earlier_line", "later_line", EDITS) >= 0
    links = pairs.join(one, "earlier").join(other, "later").where(close).select("earlier", "later").checkpoint()
    # A line that may go itself takes no other with it, so a chain of edits doesn't end far from all lines that stay.
    return links.join(links.select(F.col("later").alias("earlier")).distinct(), "earlier", "left_anti").select(F.col("later").alias("first")).distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, numbers): the lines of each document, counted from 0, that an earlier line repeats.

    Earlier means a smaller doc_id, or the same one and a smaller number.  A line that goes equals a line that stays
    or is one edit away from one: of a chain of lines, each one edit from the last, only those next to its start go.
    """
    checkpoint_root(docs.sparkSession)
    lines = _stored(_lines(docs), "lines")
    place = F.struct("doc_id", "line_no")
    classes = lines.groupBy("line_id").agg(F.min(place).alias("first"), F.first("halves").alias("halves"), F.count("*").alias("n"))
    classes = _stored(classes, "line-classes")
    near = _near(docs, classes).withColumn("near", F.lit(True))
    dropped = classes.select("line_id", "first", "n").join(near, "first", "left").where("near OR n > 1")
    later = lines.select("doc_id", "line_no", "line_id").join(dropped, "line_id").where(F.col("near").isNotNull() | (place != F.col("first")))
    return later.groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text without the lines that repeat an earlier one, n_lines before and n_dropped.

    Blank lines always stay, and lines under ``CHARS_AN_EDIT`` characters go only if an earlier one equals them.  A null text stays null and has no lines; rows
    without an id stay as they are; rows that repeat an id lose the same lines.
    """
    found = docs.select("doc_id", "text").join(repeated_lines(docs), "doc_id", "left")
    lines = F.split("text", "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("numbers", i)), "\n")
    return found.select(
        "doc_id",
        F.when(F.col("numbers").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("numbers"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document or line has already."""
    return drop_repeated_lines(spark.read.parquet(table_path(folder, "documents")))
