from datetime import date

import pytest
from pyspark.sql.functions import isnull

from nearkin import filesystem
from nearkin.rules import STOP_PREFIXES, NameRules
from nearkin.sources import store as store_module
from nearkin.sources.store import Store
from nearkin.sources.tables import Table
from tests.helpers import assert_rows, create_df

COUNTS = Table("counts", "dt date, key string, n int", "dt")
NOTES = Table("notes", "dt date, key string, n int", "dt")
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
INITIAL_ROWS = [(MONDAY, "a", 1), (MONDAY, "b", 1), (TUESDAY, "a", 1)]


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit(position=1) as changes:
        changes.append(COUNTS, create_df(spark, INITIAL_ROWS, COUNTS.schema))
    return store


def test_reopened_store_retains_rows_and_position(spark, store):
    reopened = Store(spark, store.root)
    assert_rows(reopened.read(COUNTS), INITIAL_ROWS)
    assert_rows(reopened.read(COUNTS, [str(TUESDAY), "1999-01-01"]), INITIAL_ROWS[2:])
    assert reopened.read(NOTES).isEmpty()
    assert (reopened.has_applied(1), reopened.has_applied(2)) == (True, False)


def test_upsert_writes_only_upserted_rows(spark, store):
    initial_folders = store.folders(COUNTS)
    with store.commit() as changes:
        changes.upsert(
            COUNTS,
            create_df(spark, [(MONDAY, "a", 2), (MONDAY, "c", 2)], COUNTS.schema),
            ["dt", "key"],
        )
    assert_rows(
        Store(spark, store.root).read(COUNTS),
        [(MONDAY, "a", 2), (MONDAY, "c", 2), *INITIAL_ROWS[1:]],
    )
    assert_rows(
        spark.read.parquet(*set(store.folders(COUNTS)) - set(initial_folders)).select(
            "key", "n"
        ),
        [("a", 2), ("c", 2)],
    )
    assert store.unused_folders(COUNTS) == []


def test_latest_upserts_and_deletes_take_precedence_across_compactions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_WRITES_PER_PARTITION", 3)
    initial_folders = store.folders(COUNTS, [str(MONDAY)])
    expected = {"a": 1, "b": 1}
    for key, n in [("a", 2), ("a", None), ("b", None), ("b", 5), ("c", 6)]:
        with store.commit() as changes:
            changes.upsert(
                COUNTS,
                create_df(spark, [(MONDAY, key, n)], COUNTS.schema),
                ["dt", "key"],
                isnull("n"),
            )
        expected[key] = n
        assert_rows(
            store.read(COUNTS),
            [(MONDAY, *entry) for entry in expected.items() if entry[1]]
            + INITIAL_ROWS[2:],
        )
        assert len(store.folders(COUNTS, [str(MONDAY)])) <= 3
    assert set(initial_folders) < set(store.unused_folders(COUNTS))


def test_opening_store_does_not_list_commits(spark, store, monkeypatch):
    monkeypatch.delattr(filesystem, "list_names")
    for position in range(2, 20):
        with store.commit(position):
            pass
        assert Store(spark, store.root).latest == store.latest


def test_store_rejects_mismatched_rules(spark, tmp_path):
    with Store(spark, str(tmp_path), rules=NameRules()).commit(position=1):
        pass
    assert Store(
        spark, str(tmp_path), rules=NameRules(stop_prefixes=list(STOP_PREFIXES))
    ).has_applied(1)
    with pytest.raises(ValueError, match="other rules"):
        Store(spark, str(tmp_path), rules=NameRules(block_cap=5))


def test_failure_before_commit_leaves_tables_unchanged(spark, store):
    with pytest.raises(InterruptedError), store.commit(position=2) as changes:
        changes.drop(COUNTS, [str(MONDAY)])
        changes.append(NOTES, create_df(spark, INITIAL_ROWS, NOTES.schema))
        raise InterruptedError
    for reader in (store, Store(spark, store.root)):
        assert_rows(reader.read(COUNTS), INITIAL_ROWS)
        assert reader.read(NOTES).isEmpty()
        assert reader.latest.position == 1


def test_writer_with_stale_snapshot_cannot_commit(spark, store):
    stale_store = Store(spark, store.root)
    with store.commit(position=2):
        pass
    with pytest.raises(FileExistsError), stale_store.commit(position=3):
        pass


def test_frequently_appended_partitions_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_WRITES_PER_PARTITION", 2)
    new_rows = [(MONDAY, "later", n) for n in range(4)]
    for row in new_rows:
        with store.commit() as changes:
            changes.append(COUNTS, create_df(spark, [row], COUNTS.schema))
        assert len(store.folders(COUNTS, [str(MONDAY)])) <= 2
    assert_rows(store.read(COUNTS), INITIAL_ROWS + new_rows)


@pytest.mark.parametrize("kind", ["append", "upsert"])
def test_compaction_is_deferred_until_partition_changes(
    spark, store, monkeypatch, kind
):
    def write(*rows):
        with store.commit() as changes:
            key_args = [["dt", "key"]] if kind == "upsert" else []
            getattr(changes, kind)(
                COUNTS, create_df(spark, rows, COUNTS.schema), *key_args
            )
        return store.folders(COUNTS, [str(MONDAY)])

    monkeypatch.setattr(store_module, "MAX_WRITES_PER_PARTITION", 2)
    new_rows = [
        (MONDAY, "c", 1),
        (TUESDAY, "c", 1),
        (TUESDAY, "d", 1),
        (MONDAY, "d", 1),
    ]
    uncompacted_folders = write(new_rows[0])
    assert (
        len(uncompacted_folders) == 2
        and write(new_rows[1]) == write(new_rows[2]) == write() == uncompacted_folders
    )
    assert not set(write(new_rows[3])) & set(uncompacted_folders)
    assert_rows(store.read(COUNTS), INITIAL_ROWS + new_rows)


def test_store_deletes_only_its_own_unused_folders(spark, store):
    initial_folders = store.folders(COUNTS, [str(MONDAY)])
    reopened = Store(spark, store.root)
    for n in (2, 3):
        with reopened.commit() as changes:
            changes.replace(
                COUNTS,
                create_df(spark, [(MONDAY, "a", n)], COUNTS.schema),
                [str(MONDAY)],
            )
    assert len(reopened.unused_folders(COUNTS)) == 2
    reopened.erase_own_unused_folders()
    assert reopened.unused_folders(COUNTS) == initial_folders
    assert_rows(reopened.read(COUNTS), [(MONDAY, "a", 3), INITIAL_ROWS[2]])


def test_shard_count_is_fixed_by_first_commit(spark, tmp_path):
    with Store(spark, str(tmp_path), shards=3).commit(position=1):
        pass
    shard_col = Store(spark, str(tmp_path), shards=50).shard_of("id")
    assert_rows(spark.range(100).select(shard_col).distinct(), [(0,), (1,), (2,)])
