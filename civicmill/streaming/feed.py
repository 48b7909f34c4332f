"""Helpers for reading the change feed as a stream and starting streaming jobs."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicmill.jobs.layout import OutputFolder
from civicmill.session import temporary_settings
from civicmill.sources.files import Location
from civicmill.sources.schemas import FEED_SCHEMA
from civicmill.sources.scratch import scratch_scope

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream request versions from a folder of Parquet files. A single file is treated as a bounded feed.

    Each micro-batch reads all new files unless limited by ``files_per_batch``.
    """
    if Location(spark, path).is_file():
        # The streaming file source accepts only folders and glob patterns.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, "{" + file_name + "}")
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(FEED_SCHEMA).options(**rate_limit_options).parquet(path)
    )


def start_job(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: OutputFolder,
    job_name: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming job. Its checkpoint is stored next to its tables, since they must stay in sync.

    Without a trigger ``interval`` such as "5 minutes", the job processes all available data and then stops.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(output.spark):
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(write_batch_with_cleanup)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with temporary_settings(stream.sparkSession, STATE_STORE_SETTINGS):
        return writer.option(
            "checkpointLocation", f"{output.path}/_checkpoints/{job_name}"
        ).start()
