"""Drop rows, whatever their ids are, while the texts stay where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import checkpoint_root, new_output_dir


# More rows than one file holds.
FILE_ROWS = 1 << 40


def numbered(docs: DataFrame, as_stored: bool = False) -> DataFrame:
    """Rows (row, doc): the rows of ``docs``, each with a number of its own.

    Ids may be null or repeat, so they can't tell rows apart.  The numbers are stored with the rows, as
    a second computation could give others.  Only rows that come unchanged from Parquet files
    (``as_stored``) need no such copy: their file and their place in it number them.
    """
    if as_stored:
        checkpoint_root(docs.sparkSession)
        file = F.col("_metadata.file_path").alias("file")
        # One row per file.
        files = docs.select(file).distinct().select("file", F.row_number().over(Window.orderBy("file")).cast("bigint").alias("nth")).checkpoint()
        placed = docs.select(F.struct("*").alias("doc"), file, F.col("_metadata.row_index").alias("place"))
        return placed.join(F.broadcast(files), "file").select((F.col("nth") * FILE_ROWS + F.col("place")).alias("row"), "doc")
    out = new_output_dir(docs.sparkSession, "rows")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(out)
    return docs.sparkSession.read.parquet(out)


def texts_by_row(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, with the row's number as doc_id."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def one_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of numbered rows, but only one of each group; ``groups`` (row, same) covers all rows.

    The smallest doc_id stays, and a row without an id only if no other has one.  Mostly few rows go, so
    their numbers are sent to the texts.  Numbers beyond the broadcast bound are joined by a shuffle.
    """
    checkpoint_root(rows.sparkSession)
    groups = groups.checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first")
    stay = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("same").agg(first).select("first.row")
    gone = groups.select("row").join(stay, "row", "left_anti").checkpoint()
    return rows.join(bounded_broadcast(gone), "row", "left_anti").select("doc.*")
