"""Writing stage tables and result files.

* Stage tables are Parquet; the daily and clean tables are partitioned by
  ``time_day`` so window jobs read only the days they need.
* Predicted pairs go to a headerless CSV folder that is never overwritten.
* A submission is one CSV file headed ``user_id,item_id`` with unique pairs in
  numeric order; it is written from a single, already-sorted partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    Without it every task writes one file per partition value it holds
    (tasks x days small files).  The rebalance hint lets AQE size the output:
    large partition values are split over several tasks, small ones merged.
    """
    return df.hint("rebalance", *columns)


def write_parquet(df: DataFrame, path: str, partition_by: str | list[str] | None = None, mode: str = "errorifexists") -> None:
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        rebalanced(df, cols).write.mode(mode).partitionBy(*cols).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def write_and_read_parquet(
    spark: SparkSession, df: DataFrame, path: str, partition_by: str | list[str] | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` and return the stored table, keeping the input's column order."""
    write_parquet(df, path, partition_by, mode)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_pairs_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV folder of (user_id, item_id); fails if ``path`` exists."""
    df.select("user_id", "item_id").write.mode("errorifexists").csv(path, header=False)


def read_pairs_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    return spark.read.schema("user_id BIGINT, item_id BIGINT").csv(path, header=header)


def write_submission_csv(df: DataFrame, path: str) -> None:
    """One CSV file headed user_id,item_id; rows unique and ordered numerically.

    The file is sorted in the task that writes it, so its order doesn't depend on where rows were.
    """
    pairs = df.select("user_id", "item_id").dropDuplicates().repartition(1).sortWithinPartitions("user_id", "item_id")
    pairs.write.mode("errorifexists").csv(path, header=True)


def save_catalog_table(df: DataFrame, name: str, path: str) -> None:
    """Store ``df`` as a named Parquet table at ``path`` in the session catalog."""
    df.write.format("parquet").mode("overwrite").option("path", path).saveAsTable(name)
