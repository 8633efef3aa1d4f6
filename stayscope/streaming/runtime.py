"""Shared streaming helpers for query lifecycle management and deduplication.

Each job stores its tables and checkpoints under one folder and resumes from them on restart. Its
tables skip already committed micro-batches that Spark replays after a failure.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stayscope.sources.incremental import BatchTable
from stayscope.sources.tables import read_or_empty

STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """Running streaming queries and a reader for their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the output table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def start(
    stream_df: DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    output_mode: str,
    checkpoint_folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that writes to a Parquet folder or a ``foreachBatch`` function.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Otherwise, it
    processes all available input and terminates.
    """
    writer = stream_df.writeStream.outputMode(output_mode)
    writer.option("checkpointLocation", checkpoint_folder)
    writer.trigger(
        **({"processingTime": interval} if interval else {"availableNow": True})
    )
    if callable(sink):
        writer.foreachBatch(sink)
    else:
        writer.format("parquet").option("path", sink)

    # State outgrows the heap, so use RocksDB unless the session already configures a provider.
    conf = stream_df.sparkSession.conf
    if conf.get(STATE_STORE_PROVIDER_CONF, None):
        return writer.start()
    conf.set(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_PROVIDER_CONF)


def start_append_stream(
    stream_df: DataFrame, folder: str, name: str, interval: str | None
) -> StreamJob:
    """Append a stream to the Parquet table ``name`` in a job's folder."""
    path = f"{folder}/{name}"
    schema = stream_df.schema.toDDL()
    query = start(stream_df, path, "append", f"{path}_checkpoint", interval)
    return StreamJob(
        [query], lambda: read_or_empty(stream_df.sparkSession, path, schema)
    )


def make_batch_sink(
    table: BatchTable, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` sink that applies each micro-batch to a table exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.apply(transform(batch_df), batch_id):
            # A replayed batch must still be fully consumed, or Spark cannot commit its state.
            batch_df.write.format("noop").mode("overwrite").save()

    return write_batch


def thin_copies(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch of a job's input.

    Jobs deduplicate with ``dropDuplicates``, which shuffles every duplicate on a stream. This step
    is worth the Python overhead when a single row repeats often enough to cause severe skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
