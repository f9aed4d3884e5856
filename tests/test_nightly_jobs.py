"""Tests for CLI commands that persist state in a directory between runs. All accounts and articles are synthetic."""

import shutil
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from nearkin import cli
from nearkin.jobs import article_updates
from nearkin.jobs.account_updates import read_active_accounts
from nearkin.jobs.article_updates import BAND_INDEX, PAIRS
from nearkin.jobs.nightly_names import CLUSTER_CHANGES, CLUSTERS
from nearkin.jobs.nightly_purge import purge_nightly_tables
from nearkin.jobs.nightly_reposts import apply_nightly_run
from nearkin.sources.store import Store
from tests.helpers import assert_rows, create_df
from tests.samples import generate_edge_case_tables, utc_timestamp, write_tables

DAY = date(2024, 3, 1)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command on the test tables and returns its output store."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(job, *options, output="output"):
        cli.main(
            [
                job,
                "--input",
                str(tmp_path),
                "--output",
                f"{tmp_path}/{output}",
                *map(str, options),
            ]
        )
        return Store(spark, f"{tmp_path}/{output}")

    return run_command


def raise_interrupted(*args):
    raise InterruptedError


def test_nightly_names_reports_split_and_leaves_other_clusters_unchanged(run, tmp_path):
    snapshot = [
        ("a", "teahouse"),
        ("b", "teahousexx"),
        ("c", "teahousexxxx"),
        ("d", "teahousexxxxx"),
    ]
    snapshot += [("y", "juicebar"), ("z", "juicebars")]
    change_feed = [
        (1, "b", None, True, utc_timestamp(DAY)),
        (2, "y", None, True, utc_timestamp(DAY + timedelta(1))),
    ]
    write_tables(tmp_path, {"accounts": snapshot, "nickname_changes": change_feed})
    store = run("nightly-names", "--run-day", DAY)
    expected_changes = [
        ("a", "a", 4, None, 0, 0),
        ("b", "a", 4, None, 0, 0),
        ("c", "a", 4, "c", 2, 2),
        ("d", "a", 4, "c", 2, 2),
    ]
    assert_rows(store.read(CLUSTER_CHANGES).drop("run_day"), expected_changes)
    assert_rows(
        store.read(CLUSTERS).drop("shard"),
        [("c", "c", 2), ("d", "c", 2), ("y", "y", 2), ("z", "y", 2)],
    )
    assert run("nightly-names", "--run-day", DAY).latest == store.latest
    with pytest.raises(ValueError, match="other rules"):
        run("nightly-names", "--run-day", DAY + timedelta(1), "--max-distance", 1)


def write_senders(directory, changes):
    fingerprints = [
        ("gone", "7", "20240301"),
        ("copier", "7", "20240302"),
        ("x", "9999999", "20240310"),
    ]
    fingerprints.append(("y", *fingerprints[-1][1:]))
    deliveries, change_feed = (
        [(*row, utc_timestamp(DAY)) for row in rows] for rows in (fingerprints, changes)
    )
    write_tables(
        directory, {"fingerprints": deliveries, "nickname_changes": change_feed}
    )


def read_account_ids_on_disk(directory):
    """Return the account IDs in all Parquet files under a directory, including files that no table references."""
    tables = (pq.ParquetFile(path).read() for path in directory.rglob("*.parquet"))
    columns = (
        table[name]
        for table in tables
        for name in table.column_names
        if name.startswith("account_id")
    )
    return {account_id for column in columns for account_id in column.to_pylist()}


def test_nightly_purge_rejects_store_not_written_by_nightly_article_job(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="nightly article job"):
        purge_nightly_tables(
            Store(spark, str(tmp_path)), create_df(spark, [], "nickname_changes")
        )


def test_merge_and_roll_index_jobs_run_from_cli(run, tmp_path):
    rows = [
        ("a", "7", "20240301", utc_timestamp(DAY)),
        ("b", "7", "20240229", utc_timestamp(DAY)),
    ]
    change_feed = [(1, "a", "new", False, utc_timestamp(DAY))]
    write_tables(
        tmp_path,
        {
            "fingerprints": rows[:1],
            "accounts": [("a", "old")],
            "nickname_changes": change_feed,
        },
    )
    assert_rows(
        read_active_accounts(run("merge-accounts", output="names")),
        [("a", "new", "updated", 1)],
    )
    assert (
        run("roll-index", "--run-day", DAY, output="index").read(BAND_INDEX).count()
        == 4
    )
    run("merge-pairs", "--run-day", DAY)
    write_tables(tmp_path, {"fingerprints": rows})
    assert_rows(
        run("merge-pairs", "--run-day", DAY + timedelta(1))
        .read(PAIRS)
        .select("origin"),
        [("late",)],
    )


def test_models_queues_and_partitions_are_written_under_output_directory(
    spark, run, tmp_path
):
    write_tables(tmp_path, generate_edge_case_tables() | {"name_pair_reviews": []})
    run("train-names", "--held-out-from", DAY)
    run("queue-names", "--held-out-from", DAY)
    assert_rows(spark.read.parquet(f"{tmp_path}/output/quality"), [(0, 0, None)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/output/review_queue")
        .select("score")
        .distinct(),
        [(0.5,)],
    )
    run("query", "--name", "fingerprint_validate")
    published_dir = tmp_path / "output" / "published" / "fingerprint_validate"
    assert list(published_dir.glob("articles/dt=*")) and list(
        published_dir.glob("rejected_deliveries/*.parquet")
    )


def test_nightly_run_searches_for_matches_once(spark, tmp_path, monkeypatch):
    link_calls = []
    original_link = article_updates.link_fresh_groups
    monkeypatch.setattr(
        article_updates,
        "link_fresh_groups",
        lambda *args: link_calls.append(args) or original_link(*args),
    )
    store = Store(spark, f"{tmp_path}/output")
    log_df = apply_nightly_run(
        store,
        create_df(spark, generate_edge_case_tables()["fingerprints"], "fingerprints"),
        DAY,
    )
    assert (
        log_df.filter(
            "table_name IN ('pairs', 'repeat_counts_daily') AND n_rows > 0"
        ).count()
        == 2
    )
    assert len(link_calls) == 1
