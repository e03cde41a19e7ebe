"""Exactly-once sinks.

Every streaming job returns a `DataStreamWriter` whose checkpoint is stored in its output folder. Pass it to
`run_available_now` to process the backlog and stop, or set any other trigger and `start` it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfkin.plans.workspace import scratch_scope
from shelfkin.sources import files
from shelfkin.sources.store import PendingSnapshot, create_empty_df

CHECKPOINT_DIR = "_checkpoint"

BatchHandler = Callable[[DataFrame, PendingSnapshot], None]


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_to_table(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    """Append a stream to a plain Parquet table using Spark's built-in file sink."""
    checkpoint = files.join(folder, CHECKPOINT_DIR)
    return stream_df.writeStream.format("parquet").options(
        path=str(folder), checkpointLocation=checkpoint
    )


def write_backlog_to_table(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append a stream's backlog to a table and return the full table."""
    run_available_now(append_to_table(stream_df, folder))
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(str(folder))


def publish_batches(
    stream_df: DataFrame,
    folder: str,
    handler: BatchHandler,
    start: Callable[[PendingSnapshot], None] | None = None,
) -> DataStreamWriter:
    """Apply `handler` to each micro-batch and publish its table changes atomically with the batch id.

    The batch id is used to skip an already published batch that is replayed after a restart. A new folder is
    initialized by `start`, or else by handling an empty batch, so its tables exist before any input arrives.
    A handler that reads its batch more than once should materialize it first.
    """
    spark = stream_df.sparkSession
    pending = PendingSnapshot.open(spark, folder)
    if not pending.version:
        with scratch_scope(spark):
            if start:
                start(pending)
            else:
                handler(create_empty_df(spark, stream_df.schema), pending)
            pending.publish()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        pending = PendingSnapshot.open(spark, folder)
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if pending.notes.setdefault("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"The tables in {folder} were written by a stream with another checkpoint."
            )
        if batch_id <= pending.notes.get("batch_id", -1):
            # A replayed batch must still be evaluated so that the query commits its state store.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            handler(batch, pending)
        pending.notes["batch_id"] = batch_id
        pending.publish()

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", files.join(folder, CHECKPOINT_DIR)
    )
