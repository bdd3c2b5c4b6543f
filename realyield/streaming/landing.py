"""Read a landing zone directory as a streaming file source."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from realyield.session import configured, new_scratch_path, scratch_scope
from realyield.sources.tables import ParquetTableProvider

logger = logging.getLogger(__name__)

REPLAY_BATCHES = 3

# Keep streaming state off-heap and checkpoint only each micro-batch's changes. Session settings take precedence.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """A streaming source that reads at most `files_per_batch` files from `path` per micro-batch.

    Without a trigger `interval`, such as ``"5 minutes"``, the query stops after processing the available files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    files_per_batch: int = 1000
    interval: str | None = None
    file_format: str = "parquet"

    def start(
        self,
        process_batch: Callable[[DataFrame], object],
        checkpoint: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Resume from `checkpoint`, apply the optional `transform` and pass each micro-batch to `process_batch`.

        For aggregations, a micro-batch contains only the updated groups. Interrupted micro-batches are replayed,
        so `process_batch` must be idempotent. The metrics it returns are logged.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                metrics = process_batch(batch_df)
            logger.info("Batch %d of %s: %s", batch_id, checkpoint, metrics)

        reader = self.spark.readStream.format(self.file_format).schema(self.schema)
        stream_df = reader.option("maxFilesPerTrigger", self.files_per_batch).load(
            self.path
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            (transform(stream_df) if transform else stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(run_batch)
        )
        default_conf = {
            key: value
            for key, value in ROCKSDB_STATE_CONF.items()
            if self.spark.conf.get(key, None) is None
        }
        with configured(self.spark, default_conf):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )


def replay_table(
    tables: ParquetTableProvider,
    name: str,
    only: Column | None = None,
    n_batches: int = REPLAY_BATCHES,
) -> LandingZone:
    """Return a landing zone that replays a stored table of deliveries in about `n_batches` micro-batches.

    A table with enough files is streamed in place. A file cannot be split across micro-batches, so any other
    table is first filtered by the optional `only` predicate and repartitioned into more files in scratch space.
    """
    spark = tables.spark
    df = tables[name]
    path = tables.path(name)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        path = new_scratch_path(spark, "landing")
        n_files = n_batches * max(1, df.rdd.getNumPartitions())
        (df if only is None else df.where(only)).repartition(n_files).write.parquet(
            path
        )
    return LandingZone(
        spark, path, df.schema, files_per_batch=math.ceil(n_files / n_batches)
    )
