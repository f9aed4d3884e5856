"""Binary storage for a tokenized corpus, with random access to individual tokens.

A corpus folder contains ``shards/*.dac`` and the Parquet table ``manifest``, which lists each shard with the
global offset of its first token. Only shards in the manifest are valid: every task attempt writes to unique
file names, so orphaned files from a lost executor are never read.

A shard is a sequence of little-endian 64-bit words: ``MAGIC``, the document count, the number of leading
documents with a null id, the document ids, the documents' token bounds, and the tokens as
:mod:`directly addressable codes <nearkin.llm.addressable_codes>`.

Tasks access the files through ``pyarrow.fs``, so both PyArrow and Spark must support the folder's URI.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nearkin import filesystem
from nearkin.llm.addressable_codes import WORD_DTYPE, CodeReader, encode_values
from nearkin.llm.arrays import binary_array, sizes_to_bounds, flag_run_starts
from nearkin.llm.batches import batch_slices
from nearkin.llm.tokenizing import Encoder
from nearkin.plans.frames import shuffle_partitions
from nearkin.plans.scratch import materialize

MAGIC = int.from_bytes(b"NKDAC001", "little")
HEADER_WORDS = 3
SHARD_TOKENS = 1 << 22
ENCODE_BYTES = 2 << 20
READ_TOKENS = 1 << 18
SHARD_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"


def write_tokens(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize the texts, write them to a new folder in ascending ``doc_id`` order, and return the manifest.

    Every row is written, including duplicates. Rows with the same id are sorted by text, null ids come
    first, and a null or empty text is encoded as just the end-of-text id. Other columns are not read, and
    an empty input produces an empty manifest. A shard is flushed after the batch that brings it to
    ``shard_tokens``, so even a very long text never spans shards.

    The texts are range-partitioned by id in a single shuffle. The global running sum needs only one total
    per partition. Raises ``FileExistsError`` if the folder already contains a manifest.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    filesystem.create_folder(spark, f"{folder}/shards")
    shards_uri = filesystem.resolve_pyarrow_uri(spark, f"{folder}/shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard_index, (doc_ids, token_ids, sizes) in enumerate(
            _fill_shards(batches, encoder, shard_tokens)
        ):
            file_name = f"{partition_id:09}-{shard_index:06}-{uuid.uuid4().hex}.dac"
            n_bytes = _write_shard(
                f"{shards_uri}/{file_name}", doc_ids, token_ids, sizes
            )
            entry = {
                "file": file_name,
                "n_documents": len(sizes),
                "n_tokens": len(token_ids),
                "n_bytes": n_bytes,
            }
            yield pa.RecordBatch.from_pylist(
                [{**entry, "part": partition_id, "offset": offset}]
            )
            offset += len(token_ids)

    texts = documents.select(col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = materialize(
        sorted_texts.mapInArrow(write_shards, f"{SHARD_SCHEMA}, part long, offset long")
    )
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offsets = totals.select(
        "part",
        (F.sum("total").over(Window.orderBy("part")) - col("total")).alias("origin"),
    )
    manifest = shards.join(partition_offsets, "part").withColumn(
        "start", col("origin") + col("offset")
    )
    return materialize(manifest.drop("part", "origin", "offset"), f"{folder}/manifest")


def _fill_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and per-document token counts for each shard of a partition."""
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_ids, sizes = zip(*buffer, strict=True)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(sizes),
        )

    for batch in batches:
        for row_slice in batch_slices(batch["text"], ENCODE_BYTES):
            buffer.append(
                (batch["doc_id"][row_slice], *encoder.encode(batch["text"][row_slice]))
            )
            if sum(len(token_ids) for _, token_ids, _ in buffer) >= shard_tokens:
                yield flush()
    if buffer:
        yield flush()


def _write_shard(
    uri: str, doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray
) -> int:
    index = np.concatenate(
        [
            [MAGIC, len(sizes), doc_ids.null_count],
            doc_ids.fill_null(0).to_numpy(),
            sizes_to_bounds(sizes),
        ]
    )
    fs, path = FileSystem.from_uri(uri)
    with fs.open_output_stream(path, compression=None) as file:
        return file.write(index.astype("<i8")) + file.write(encode_values(token_ids))


class Shard:
    """Reader for an open shard file.

    Attributes:
        tokens: The shard's token ids; ``tokens[i]`` and ``tokens.read(start, stop)`` read only the data they need.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        magic, self._n_documents, self._n_nameless = self._words(
            0, HEADER_WORDS
        ).tolist()
        if magic != MAGIC:
            raise ValueError("not a token shard")
        codes_offset = HEADER_WORDS + 2 * self._n_documents + 1
        self.tokens = CodeReader(
            lambda offset, count: self._words(codes_offset + offset, count)
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the ids of the shard's documents and their bounds in ``tokens``."""
        n_docs = self._n_documents
        index = self._words(HEADER_WORDS, 2 * n_docs + 1).view("<i8")
        return (
            pa.array(index[:n_docs], mask=np.arange(n_docs) < self._n_nameless),
            index[n_docs:],
        )

    def _words(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(
                count * WORD_DTYPE.itemsize, offset * WORD_DTYPE.itemsize
            ),
            WORD_DTYPE,
            count,
        )


@contextmanager
def open_shard(uri: str) -> Iterator[Shard]:
    """Open a single shard without Spark, for example from a training job's data loader."""
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        yield Shard(file)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tokenized documents of a corpus folder into a DataFrame.

    Columns: ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``, and ``ids``
    (its token ids, packed as little-endian unsigned 32-bit integers).
    """
    shards_uri = filesystem.resolve_pyarrow_uri(spark, f"{folder}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_shard(f"{shards_uri}/{entry['file']}") as shard:
                    yield from _read_documents(shard, entry["start"])

    manifest = spark.read.schema("file string, start long").parquet(
        f"{folder}/manifest"
    )
    repartitioned = manifest.repartition(shuffle_partitions(manifest))
    return repartitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_documents(shard: Shard, shard_offset: int) -> Iterator[pa.RecordBatch]:
    doc_ids, bounds = shard.documents()
    batch_starts = np.flatnonzero(flag_run_starts(bounds[:-1] // READ_TOKENS)).tolist()
    for start, stop in zip(
        batch_starts, [*batch_starts[1:], len(doc_ids)], strict=True
    ):
        batch_bounds = bounds[start : stop + 1]
        token_ids = shard.tokens.read(batch_bounds[0], batch_bounds[-1]).astype(
            "<u4", copy=False
        )
        packed = binary_array(
            token_ids.view(np.uint8),
            (batch_bounds - batch_bounds[0]) * token_ids.itemsize,
        ).cast(pa.binary())
        columns = {
            "doc_id": doc_ids[start:stop],
            "start": shard_offset + batch_bounds[:-1],
            "n_tokens": np.diff(batch_bounds),
            "ids": packed,
        }
        yield pa.RecordBatch.from_pydict(columns)
