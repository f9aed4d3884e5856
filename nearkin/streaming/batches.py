"""Apply micro-batches to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nearkin.plans.scratch import scratch_scope
from nearkin.sources.store import DEFAULT_SHARDS, Transaction, Store
from nearkin.sources.tables import Table, get_partition_values


def create_store_writer(
    stream: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, Store, Transaction], None],
    after_commit: Callable[[Store], None] | None = None,
    shards: int = DEFAULT_SHARDS,
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` on each micro-batch and commits its changes with the batch ID.

    Spark replays any batch that it has not recorded as complete. If that batch was committed it is skipped;
    otherwise it left the store unchanged. ``after_commit`` runs in both cases and must be idempotent.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, root, shards)
        if store.has_applied(batch_id):
            # An upstream stateful operator commits its state only if the batch is fully consumed.
            batch.write.format("noop").mode("overwrite").save()
        else:
            with scratch_scope(batch.sparkSession), store.commit(batch_id) as txn:
                process_batch(batch, store, txn)
        if after_commit:
            after_commit(store)

    return stream.writeStream.option(
        "checkpointLocation", f"{root}/checkpoint"
    ).foreachBatch(on_batch)


def filter_new_rows(
    store: Store, table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose keys are not yet in the table, reading only the partitions present in ``df``."""
    existing = store.read(table, get_partition_values(df, table.partition_by))
    return df.select(*table.columns).distinct().join(existing, list(keys), "left_anti")


def run_available_batches(writer: DataStreamWriter) -> StreamingQuery:
    """Process all available data and return the terminated query."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
