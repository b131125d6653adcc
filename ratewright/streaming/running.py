"""Helpers for running streaming queries and writing each micro-batch exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ratewright.session import apply_default_settings
from ratewright.sources.filesystem import Location
from ratewright.sources.scratch import discard, materialize
from ratewright.sources.warehouse import Table, Warehouse

_STATE_STORE = "spark.sql.streaming.stateStore"
_LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Tracking the row count would add a second lookup to every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    writer: DataStreamWriter,
    store: Warehouse,
    name: str,
    follow: bool,
    large_state: bool = False,
) -> None:
    """Run a query from its warehouse checkpoint until it has caught up, or indefinitely if ``follow`` is set.

    Set ``large_state`` when state grows with the data. It is then kept in RocksDB rather than on
    the heap, unless the session already configures a state store provider.
    """
    writer = writer.option("checkpointLocation", _checkpoint_path(store, name))
    if not follow:
        writer = writer.trigger(availableNow=True)
    # A query copies the session config when it starts, so these settings can be unset right after.
    applied_settings = apply_default_settings(
        store.spark, _LARGE_STATE_SETTINGS if large_state else {}
    )
    try:
        query = writer.start()
    finally:
        for setting in applied_settings:
            store.spark.conf.unset(setting)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_batches_idempotently(
    stream_df: DataFrame,
    store: Warehouse,
    name: str,
    write_fn: Callable[[Table, DataFrame, dict], object],
) -> DataStreamWriter:
    """Return a writer that calls ``write_fn(table, batch_df, commit_metadata)`` for each uncommitted micro-batch.

    ``write_fn`` must commit the metadata atomically with the rows. It holds the stream and batch IDs,
    which are used to detect a batch that Spark replays after a restart.
    """
    table = store[name]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            Location(store.spark, _checkpoint_path(store, name)).read_text("metadata")
        )["id"]
        commit_metadata = {"stream": stream_id, "batch_no": batch_id}
        if not commit_metadata.items() <= table.notes().items():
            write_fn(table, batch_df, commit_metadata)
        else:
            # Stateful operators commit their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(process_batch)


def write_updates_idempotently(
    aggregated_df: DataFrame,
    store: Warehouse,
    name: str,
    write_fn: Callable[[Table, DataFrame, dict], object],
) -> DataStreamWriter:
    """Like ``write_batches_idempotently``, but for an aggregation in update mode.

    Each batch is materialized so that ``write_fn`` can read it repeatedly. Caching is not enough: a self-join
    misses the cache, and a task that opens its state store twice blocks on its own lock until it fails.
    """

    def write_materialized(
        table: Table, batch_df: DataFrame, commit_metadata: dict
    ) -> None:
        updates_df = materialize(batch_df, f"{store.root}/checkpoints")
        try:
            write_fn(table, updates_df, commit_metadata)
        finally:
            discard(updates_df)

    return write_batches_idempotently(
        aggregated_df, store, name, write_materialized
    ).outputMode("update")


def _checkpoint_path(store: Warehouse, name: str) -> str:
    return f"{store.root}/checkpoints/{name}"
