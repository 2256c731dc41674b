"""Pairs that were put in the cart and not bought since, kept current while the log streams in.

All that counts of a pair are its latest cart hour and its latest purchase hour.  A maximum doesn't depend on the
order of what it is taken over, nor on repeats, so rows may arrive as late as they like and a micro-batch may be
replayed after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.events import PAIR
from ..sources.versions import VersionedTable
from .behavior_stream import catalog_event_rows

HOURS = ["last_cart_hour", "last_purchase_hour"]
HOURS_SCHEMA = "user_id BIGINT, item_id BIGINT, last_cart_hour TIMESTAMP_NTZ, last_purchase_hour TIMESTAMP_NTZ"


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR).agg(*[F.max(hour).alias(hour) for hour in HOURS])


class OpenCarts:
    """Latest cart and purchase hours per pair: a part for each micro-batch, merged into one from time to time."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 50):
        self.spark = spark
        self.versions = VersionedTable(spark, path)
        self.path = path
        self.compact_every = compact_every

    def _parts(self) -> str:
        return f"{self.versions.current() or self.path}/hours"

    def _hours(self) -> DataFrame:
        return _latest(self.spark.read.schema(HOURS_SCHEMA).parquet(self._parts()))

    def merge(self, events: DataFrame) -> None:
        """Add the carts and purchases among ``events``; merging the same events again changes nothing."""
        hours = [F.when(F.col("behavior_type") == code, F.col("event_hour")).alias(hour) for code, hour in zip((3, 4), HOURS)]
        _latest(events.where("behavior_type IN (3, 4)").select(*PAIR, *hours)).write.mode("append").parquet(self._parts())

    def compact(self) -> None:
        """Merge all parts into one; until that is recorded, readers and a restarted stream use the old ones."""
        hours = self._hours()
        self.versions.replace(lambda path: hours.write.parquet(f"{path}/hours"))

    def read(self) -> DataFrame:
        """Pairs whose last cart is later than their last purchase; one in the same hour closes the cart."""
        bought_since = F.col("last_purchase_hour") >= F.col("last_cart_hour")
        return self._hours().where(F.col("last_cart_hour").isNotNull() & ~F.coalesce(bought_since, F.lit(False)))

    def start(self, stream: DataFrame, item_subset: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        def process(batch: DataFrame, batch_id: int) -> None:
            self.merge(batch)
            if (batch_id + 1) % self.compact_every == 0:
                self.compact()

        writer = catalog_event_rows(stream, item_subset).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()
