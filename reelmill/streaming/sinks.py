"""Exactly-once sinks. A job keeps its checkpoints and tables under one ``root`` directory.

Restarting a job with the same root resumes it. By default a job processes the available data and stops;
pass ``trigger={"processingTime": "1 minute"}`` to keep it running.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmill.sources.store import TableStore
from reelmill.workspace import scratch_scope

Trigger = Mapping[str, object]

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_POLL_INTERVAL_SECONDS = 5

# State that never expires must stay off the JVM heap. These defaults apply unless the session overrides them.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_table(
    stream_df: DataFrame, root: str, table: str, trigger: Trigger
) -> StreamingQuery:
    """Append the stream's rows to the Parquet directory ``<root>/<table>``."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{root}/{table}")
    return _start(
        stream_df.sparkSession, writer, f"{root}/checkpoints/{table}", trigger
    )


def commit_batches(
    stream_df: DataFrame,
    root: str,
    batch_fn: Callable[[TableStore, DataFrame], object],
    mode: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``batch_fn(store, batch_df)`` for each micro-batch, inside its own commit to the store at ``root``.

    The commit records the batch id, so writes are idempotent when Spark replays a batch after a restart.
    """
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, root)
        last_batch_id = store.notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the tables in {root} are ahead of its checkpoint, which must have been lost"
            )
        if batch_id == last_batch_id:
            # This batch is already committed, but it must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark), store.commit(batch_id=batch_id):
            batch_fn(store, batch_df)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(commit_batch)
    return _start(spark, writer, f"{root}/checkpoints/commits", trigger)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for a job's queries to terminate. As soon as any fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query with the state store defaults, then restore the session config; the query keeps its own copy."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
