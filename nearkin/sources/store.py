"""Parquet tables that incremental jobs and streams update atomically.

Plain Parquet has no merge, and an in-place overwrite can leave a table partially written. Here every
write goes to a new folder, and a numbered commit file then lists the folders that make up each table::

    <root>/<table>/write=<id>/<partition column>=<value>/part-*.parquet
    <root>/commits/0000000007.json

An upsert writes only the changed rows, as a *patch* that is merged on read. A partition that has
accumulated many writes is compacted by the next write that changes it; no other partition is touched.

A job that stops before committing leaves the tables unchanged. One commit covers all tables under a
root together with the job's position, so a replayed batch is detected and skipped. A root supports one
writer at a time. Replaced folders stay on disk for readers of older commits;
:meth:`Store.unused_folders` lists them for a retention job.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from nearkin import filesystem
from nearkin.plans.concurrency import run_concurrently
from nearkin.plans.scratch import materialize
from nearkin.rules import ArticleRules, NameRules, validate_and_serialize_rules
from nearkin.sources.tables import (
    Table,
    get_partition_values,
    partitioned_writer,
    read_partitions,
)

# A partition with this many writes is compacted into one folder the next time it changes.
MAX_WRITES_PER_PARTITION = 32
DEFAULT_SHARDS = 16
ROWS, PATCH = "write=w", "write=p"


@dataclass
class Commit:
    """The metadata stored in a commit file.

    Attributes:
        shards: The number of hash partitions for tables that are not partitioned by day.
        version: The number of commits so far.
        position: The last batch or day that was applied.
        watermark: The latest day reached by a stream that expires old rows.
        rules: The serialized rules used to build the tables, if the job provided any.
        writes: The write folders that hold the data, by table and partition value.
        keys: The upsert key columns of each table that has been patched.
    """

    shards: int
    version: int = 0
    position: int | None = None
    watermark: str | None = None
    rules: str | None = None
    writes: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    keys: dict[str, list[str]] = field(default_factory=dict)


class Store:
    """The tables under one root, as of its ``latest`` commit.

    Args:
        shards: The number of hash partitions, fixed by the first commit. A shard can span any
            number of files.
        rules: The rules the caller will write with. The first rules are recorded; different ones are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        shards: int = DEFAULT_SHARDS,
        rules: NameRules | ArticleRules | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.latest = Commit(shards)
        self._written: set[tuple[Table, str]] = set()
        if version := self._last_version():
            self.latest = Commit(
                **json.loads(
                    filesystem.read_text(
                        spark, f"{root}/commits/{_commit_file_name(version)}"
                    )
                )
            )
        if rules:
            self.latest.rules = validate_and_serialize_rules(rules, self.latest.rules)

    def _last_version(self) -> int:
        """Find the latest commit version by exponential search, which relies on versions having no gaps."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(
                self.spark, f"{self.root}/commits/{_commit_file_name(version)}"
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def has_applied(self, position: int) -> bool:
        """Return whether this position, or a later one, has been committed."""
        return self.latest.position is not None and position <= self.latest.position

    def shard_of(self, key: str) -> Column:
        """Hash a key column to its shard number."""
        return pmod(xxhash64(key), self.latest.shards).cast("int")

    def partitions(self, table: Table) -> list[str]:
        """Return the table's sorted partition values."""
        return sorted(self.latest.writes.get(table.name, {}))

    def folders(
        self, table: Table, partitions: Collection[str] | None = None, kind: str = ""
    ) -> list[str]:
        """List the table's folders, optionally filtered by partition and by ``kind`` (``ROWS`` or ``PATCH``)."""
        writes = self.latest.writes.get(table.name, {})
        values = writes if partitions is None else writes.keys() & set(partitions)
        return [
            f"{self.root}/{table.name}/{write_dir}/{table.partition_by}={value}"
            for value in sorted(values)
            for write_dir in writes[value]
            if write_dir.startswith(kind)
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or the given partitions, with patches applied. An unwritten table reads as empty."""
        base_path = f"{self.root}/{table.name}"
        base_rows = read_partitions(
            self.spark, base_path, self.folders(table, partitions, ROWS), table.schema
        )
        if not (folders := self.folders(table, partitions, PATCH)):
            return base_rows
        keys = self.latest.keys[table.name]
        patches = read_partitions(
            self.spark,
            base_path,
            folders,
            f"{table.schema}, _version bigint, _removed boolean",
        )
        with_max_version = patches.withColumn(
            "_newest", F.max("_version").over(Window.partitionBy(*keys))
        )
        latest_upserts = with_max_version.filter(
            "_version = _newest AND NOT _removed"
        ).select(*table.columns)
        return latest_upserts.unionByName(base_rows.join(patches, keys, "left_anti"))

    def unused_folders(self, table: Table) -> list[str]:
        """List folders that were replaced, expired or never committed. Only reliable while no job is writing."""
        base_path = f"{self.root}/{table.name}"
        on_disk = {
            f"{base_path}/{write_dir}/{partition}"
            for write_dir in filesystem.list_names(self.spark, base_path)
            for partition in filesystem.list_names(
                self.spark, f"{base_path}/{write_dir}"
            )
        }
        return sorted(on_disk - set(self.folders(table)))

    def erase_own_unused_folders(self) -> None:
        """Delete the folders written by this instance that the latest commit no longer references.

        This invalidates DataFrames read from an older commit. Folders from other runs are never deleted.
        """
        referenced = {
            folder
            for table in {table for table, _ in self._written}
            for folder in self.folders(table)
        }
        for _, folder in self._written:
            if folder not in referenced:
                fs, path = filesystem.get_fs_and_path(self.spark, folder)
                fs.delete(path, True)

    @contextmanager
    def commit(self, position: int | None = None) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        draft = copy.deepcopy(self.latest)
        if position is not None:
            draft.position = position
        txn = Transaction(self, draft)
        yield txn
        self._written.update(txn.write_rows())
        if draft != self.latest:
            draft.version += 1
            file_name = _commit_file_name(draft.version)
            filesystem.create_text(
                self.spark, f"{self.root}/commits", file_name, json.dumps(asdict(draft))
            )
            self.latest = draft


class Transaction:
    """The pending writes of one commit, at most one per table. They are invisible to readers until committed."""

    def __init__(self, store: Store, draft: Commit) -> None:
        self._store = store
        self._draft = draft
        self._added: list[tuple[Table, DataFrameWriter, str]] = []
        self._keys: dict[str, list[str]] = {}

    def append(self, table: Table, rows: DataFrame, clustered: bool = False) -> None:
        """Append rows to a table that never receives upserts.

        Set ``clustered`` to skip the shuffle when each task already holds rows for only a few partitions.
        """
        rows, fragmented = self._with_fragmented(table, rows)
        if fragmented:
            rows = rows.select(*table.columns).unionByName(
                self._store.read(table, fragmented)
            )
        write_fn = self.retain if clustered and not fragmented else self.replace
        write_fn(table, rows, fragmented)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        keys: Sequence[str],
        removed: Column | None = None,
    ) -> None:
        """Upsert rows, replacing all existing rows with the same keys. Rows where ``removed`` is true are deletes.

        A table's keys must be non-null, must not change, and must determine the partition.
        """
        removed = lit(False) if removed is None else removed
        if not self._draft.writes.get(table.name):
            self.replace(table, rows.filter(~removed), [])
            return
        version = lit(self._draft.version + 1).cast("bigint").alias("_version")
        patch = rows.select(*table.columns, version, removed.alias("_removed"))
        patch, fragmented = self._with_fragmented(table, patch)
        if fragmented:
            self.replace(table, self._store.read(table, fragmented), fragmented)
        self._added.append(
            (table, partitioned_writer(patch, table.partition_by), PATCH)
        )
        self._keys[table.name] = list(keys)

    def replace(self, table: Table, rows: DataFrame, partitions: Iterable[str]) -> None:
        """Drop the given partitions and add rows."""
        self.drop(table, partitions)
        self._added.append(
            (
                table,
                partitioned_writer(rows.select(*table.columns), table.partition_by),
                ROWS,
            )
        )

    def retain(self, table: Table, rows: DataFrame, partitions: Iterable[str]) -> None:
        """Like :meth:`replace`, but without a shuffle, for rows read from those partitions and so already clustered."""
        self.drop(table, partitions)
        self._added.append(
            (
                table,
                rows.select(*table.columns).write.partitionBy(table.partition_by),
                ROWS,
            )
        )

    def _with_fragmented(
        self, table: Table, rows: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows, materialized if they had to be scanned, and their partitions that need compaction."""
        writes = self._draft.writes.get(table.name, {})
        fragmented = {
            value
            for value, folders in writes.items()
            if len(folders) >= MAX_WRITES_PER_PARTITION
        }
        if not fragmented:
            return rows, []
        rows = materialize(rows)
        return rows, sorted(
            fragmented.intersection(get_partition_values(rows, table.partition_by))
        )

    def drop(self, table: Table, partitions: Iterable[str]) -> None:
        """Drop the given partitions from the table."""
        for value in partitions:
            self._draft.writes.get(table.name, {}).pop(value, None)

    def set_watermark(self, day: str) -> None:
        """Record the latest day that a stream has reached."""
        self._draft.watermark = day

    def write_rows(self) -> list[tuple[Table, str]]:
        """Run all pending writes concurrently, record their new folders in the draft commit, and return them."""
        spark, written = self._store.spark, []

        def write_folder(
            table: Table, writer: DataFrameWriter, kind: str
        ) -> tuple[Table, str, list[str]]:
            write_dir = f"{kind}{uuid.uuid4().hex}"
            folder = f"{self._store.root}/{table.name}/{write_dir}"
            writer.parquet(folder)
            return table, write_dir, filesystem.list_names(spark, folder)

        for table, write_dir, partitions in run_concurrently(
            spark, [partial(write_folder, *args) for args in self._added]
        ):
            for partition in partitions:
                value = partition.removeprefix(f"{table.partition_by}=")
                self._draft.writes.setdefault(table.name, {}).setdefault(
                    value, []
                ).append(write_dir)
                written.append(
                    (table, f"{self._store.root}/{table.name}/{write_dir}/{partition}")
                )
            if partitions and write_dir.startswith(PATCH):
                self._draft.keys[table.name] = self._keys[table.name]
        return written


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
