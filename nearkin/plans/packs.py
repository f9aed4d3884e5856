"""A compressed columnar shuffle, for searches that replicate each row under several keys.

Spark shuffles row by row, so every replica carries the cost of all its columns. Here the rows for one task
are serialized as a *pack*, a compressed Arrow batch in which repeated values take up almost no space.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of rows a task holds in memory at once, on either side of the shuffle.
TASK_ROWS = 1_000_000
PAIRS_PER_BATCH = 20_000

Batches = Iterator[pa.RecordBatch]


def rebatch(batches: Batches, n_rows: int) -> Batches:
    """Combine the input into non-empty batches of about ``n_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= n_rows:
            chunk = pa.concat_batches(buffer)
            buffer = []
            buffered_rows = 0
            yield chunk
    if buffered_rows:
        yield pa.concat_batches(buffer)


def take_pair_batches(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> Batches:
    """Yield batches of pairs from two equal-length index arrays, with left rows as side 1 and right rows as side 2."""
    names = [
        f"{name}_{side}"
        for side, batch in ((1, left), (2, right))
        for name in batch.schema.names
    ]
    for start in range(0, len(left_indices), PAIRS_PER_BATCH):
        batch_slice = slice(start, start + PAIRS_PER_BATCH)
        yield pa.RecordBatch.from_arrays(
            left.take(left_indices[batch_slice]).columns
            + right.take(right_indices[batch_slice]).columns,
            names,
        )


def search_partitions(
    df: DataFrame,
    key: Column,
    n_rows: int,
    search: Callable[[pa.RecordBatch], Batches],
    sides: tuple[DataFrame, DataFrame],
    runs: str | None = None,
) -> DataFrame:
    """Hash-partition rows by a key and pass each partition to a search function that yields pairs.

    Args:
        key: The partition key. Rows with equal keys are searched together, so each key's rows must fit in one task.
        n_rows: Approximate row count, which determines the number of tasks.
        sides: DataFrames that define the schemas of the two sides of the output pairs.
        runs: A low-cardinality ``bigint`` column. Packs cluster rows by it and otherwise preserve row order.
    """
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS)
    )

    def pack_batches(batches: Batches) -> Batches:
        for chunk in rebatch(batches, TASK_ROWS):
            task_ids = chunk["_task"].to_numpy().astype(np.min_scalar_type(n_tasks))
            order = np.argsort(
                chunk[runs].to_numpy().astype(np.uint16) if runs else task_ids,
                kind="stable",
            )
            chunk = chunk.drop_columns("_task").take(
                order[np.argsort(task_ids[order], kind="stable")]
            )
            sizes = np.bincount(task_ids)
            offsets, nonempty_tasks = np.cumsum(sizes) - sizes, np.flatnonzero(sizes)
            packs = [
                _serialize_compressed(chunk.slice(offsets[task_id], sizes[task_id]))
                for task_id in nonempty_tasks
            ]
            yield pa.record_batch(
                {
                    "task": pa.array(nonempty_tasks, pa.int32()),
                    "pack": pa.array(packs, pa.binary()),
                }
            )

    def unpack_and_search(batches: Batches) -> Batches:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        readers = (
            pa.ipc.open_stream(pack.as_buffer(), options=options)
            for batch in batches
            for pack in batch["pack"]
        )
        for partition in rebatch(
            (reader.read_next_batch() for reader in readers), sys.maxsize
        ):
            yield from search(partition)

    with_task_ids = df.withColumn("_task", pmod(xxhash64(key), n_tasks).cast("int"))
    shuffled = with_task_ids.mapInArrow(
        pack_batches, "task int, pack binary"
    ).repartitionById(n_tasks, "task")
    schema = ", ".join(
        f"{name}_{side} {dtype}"
        for side in (1, 2)
        for name, dtype in sides[side - 1].dtypes
    )
    return shuffled.mapInArrow(unpack_and_search, schema)


def _serialize_compressed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
