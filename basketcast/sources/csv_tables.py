"""CSV sources and sinks for logs and stage tables exchanged as files.

CSV files bind columns by *position* if read with a schema, so a file with
extra or reordered columns would be silently misread.  These readers always
take the header first (every column as text), then select the wanted columns
by *name* and cast them explicitly.  Cells that do not convert become NULL
(``try_cast``) instead of failing the job, so bad rows can be set aside later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BEHAVIOR_CSV_COLUMNS = {"user_id": "bigint", "item_id": "bigint", "behavior_type": "int", "time": "string"}
CATALOG_CSV_COLUMNS = {"item_id": "bigint"}

DAILY_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("time_day", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        *[T.StructField(f"type_{k}", T.LongType()) for k in (1, 2, 3, 4)],
    ]
)


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a headed CSV as text, named by the header."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def select_typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Pick ``columns`` by name and cast each (NULL where a cell does not convert)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}; it has {df.columns}")
    return df.select(*[F.trim(F.col(c)).try_cast(t).alias(c) if t != "string" else F.col(c) for c, t in columns.items()])


def read_behavior_csv(spark: SparkSession, path: str) -> DataFrame:
    """The behaviour log from headed CSV: user_id, item_id, behavior_type, time; other columns ignored."""
    return select_typed(read_headed_csv(spark, path), BEHAVIOR_CSV_COLUMNS)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalog item ids from headed CSV; other columns ignored, repeats kept."""
    return select_typed(read_headed_csv(spark, path), CATALOG_CSV_COLUMNS)


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stage table written with a header, typed by ``schema`` and bound by name.

    A leading unnamed index column (as some tools write) is ignored.
    """
    cols = {f.name: f.dataType.simpleString() for f in schema.fields}
    return select_typed(read_headed_csv(spark, path), cols)


def read_text_csv(spark: SparkSession, path: str, numeric: list[str]) -> DataFrame:
    """A headed CSV with the ``numeric`` columns converted to doubles (NULL when not a number)."""
    df = read_headed_csv(spark, path)
    return df.select(*[F.trim(F.col(c)).try_cast("double").alias(c) if c in numeric else F.col(c) for c in df.columns])


def write_stage_csv(df: DataFrame, path: str) -> None:
    """Write a stage table as headed CSV into a new folder (fails if ``path`` exists).

    Let ``VersionedTable.replace`` choose the folder to write over a stage that others read.
    """
    df.write.mode("errorifexists").option("header", True).csv(path)


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Name DataFrames so SQL text can refer to them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register ``views`` and run ``sql`` over them."""
    register_views(spark, views)
    return spark.sql(sql)
