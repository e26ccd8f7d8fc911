"""Exactly-once streaming sinks.

Each micro-batch is committed as one journal step, numbered by its batch id. The checkpoint is stored
alongside the table, so a batch replayed after a restart is detected and not written again.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.sources.journal import MAX_CHANGES, Journal, KeyedTable, open_table
from tallymill.storage import join_path, path_exists

# State grows with the number of keys, so use RocksDB to keep it on executor disk instead of the heap.
# Row count tracking is disabled because it costs an extra lookup per write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StoredStream:
    """A streaming query and its output table."""

    query: StreamingQuery
    table: Journal | KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.table.read()


def read_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows committed to the `output` directory so far. Intended for external consumers."""
    return open_table(spark, join_path(output, "table")).read()


def await_all(streams: Sequence[StoredStream]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    active_queries = [stream.query for stream in streams]
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def upsert_stream(
    df: DataFrame,
    output: str,
    keys: Sequence[str],
    every: str | None = None,
    max_changes: int = MAX_CHANGES,
) -> StoredStream:
    """Upsert a streaming aggregate into a keyed table, writing only the keys that change.

    `every` is the trigger interval, such as "1 minute". Without it, the query processes the available
    data and stops. Changes are compacted into a full snapshot every `max_changes` batches.
    """
    table = KeyedTable(
        df.sparkSession, join_path(output, "table"), df.schema, keys, max_changes
    )
    return _start_stream(df, table, output, every)


def append_stream(df: DataFrame, output: str, every: str | None = None) -> StoredStream:
    """Append each row that a stream emits to a table. See `upsert_stream` for `every`."""
    table = Journal(df.sparkSession, join_path(output, "table"), df.schema)
    return _start_stream(df, table, output, every)


def _start_stream(
    df: DataFrame, table: Journal | KeyedTable, output: str, every: str | None
) -> StoredStream:
    checkpoint_path = join_path(output, "checkpoint")
    mismatch_error = RuntimeError(
        f"the table and the checkpoint in {output} don't belong together"
    )
    if not path_exists(df.sparkSession, checkpoint_path) and table.steps():
        raise mismatch_error

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_replay = table.has(batch_id)
        is_consecutive = batch_id == 0 or table.has(batch_id - 1)
        if table.has(batch_id + 1) or not (is_replay or is_consecutive):
            raise mismatch_error
        if is_replay:
            # A replayed batch must still be executed to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.write(batch_df, batch_id)

    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _apply_state_store_defaults(df.sparkSession):
        return StoredStream(writer.start(), table)


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
