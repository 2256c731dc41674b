"""Jobs that move stage tables through CSV files and SQL views."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import COUNT_COLUMNS, feature_columns
from ..operators import examples as ex
from ..sources import csv_tables
from ..sources.versions import stored_table
from . import common
from .common import DAILY_COUNTS_CTE, VALID_EVENTS_CTE


def sink_stage_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table written over the headed CSV stage ``daily_csv`` and read back typed, by column name."""
    daily = common.daily(spark, folder)
    out = stored_table(spark, "daily_csv").replace(lambda path: csv_tables.write_stage_csv(daily, path))
    return csv_tables.read_stage_csv(spark, out, csv_tables.DAILY_STAGE_SCHEMA)


SINK_STAGE_CSV_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE}
SELECT * FROM daily
"""

# Window features in SQL text over a view of window counts, as analysts write it.
WINDOW_FEATURES_SQL_TEXT = """
SELECT user_id, item_id, type_1, type_2, type_3, type_4,
  CAST(type_1 AS DOUBLE) AS t1, CAST(2 * type_2 AS DOUBLE) AS t2, CAST(2 * type_3 AS DOUBLE) AS t3,
  CAST(type_4 AS DOUBLE) AS t4, CAST(type_1 + 2 * type_2 + 3 * type_3 - type_4 AS DOUBLE) AS t5,
  (type_1 + 1) / CAST(type_1 + type_2 + type_3 + type_4 + 1 AS DOUBLE) AS t6,
  (type_2 + 1) / CAST(type_1 + type_2 + type_3 + type_4 + 1 AS DOUBLE) AS t7,
  (type_3 + 1) / CAST(type_1 + type_2 + type_3 + type_4 + 1 AS DOUBLE) AS t8,
  (type_4 + 1) / CAST(type_1 + type_2 + type_3 + type_4 + 1 AS DOUBLE) AS t9
FROM window_counts
WHERE type_4 < 20
"""


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """Features of the 2014-12-14..16 window computed by SQL text over a named view."""
    counts = ex.window_counts(common.daily(spark, folder), "2014-12-17", 3).drop("label_day")
    return csv_tables.run_sql(spark, {"window_counts": counts}, WINDOW_FEATURES_SQL_TEXT)


SQL_OVER_VIEWS_SQL = f"""
WITH {VALID_EVENTS_CTE}, {DAILY_COUNTS_CTE},
window_counts AS (
  SELECT user_id, item_id, CAST(sum(type_1) AS BIGINT) AS type_1, CAST(sum(type_2) AS BIGINT) AS type_2,
    CAST(sum(type_3) AS BIGINT) AS type_3, CAST(sum(type_4) AS BIGINT) AS type_4
  FROM daily WHERE time_day BETWEEN DATE '2014-12-14' AND DATE '2014-12-16' GROUP BY user_id, item_id
)
{WINDOW_FEATURES_SQL_TEXT}
"""


def text_examples(spark: SparkSession, path: str, purchase_cap: int = 20) -> DataFrame:
    """Features and indexed labels of training examples stored as a headed text CSV.

    Cells are converted leniently, rows with a missing number or ``purchase_cap`` or more purchases are
    dropped, and ``label_index`` numbers the labels by falling frequency, the smaller one first on a tie.
    """
    rows = csv_tables.read_text_csv(spark, path, [*COUNT_COLUMNS, "label"]).na.drop(subset=[*COUNT_COLUMNS, "label"])
    keys = [F.col(c).cast("bigint").alias(c) for c in ("user_id", "item_id")]
    examples = rows.where(F.col("type_4") < purchase_cap).select(*keys, *feature_columns(), "label")
    return StringIndexer(inputCol="label", outputCol="label_index").fit(examples).transform(examples)
