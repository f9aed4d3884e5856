"""Test that streaming jobs neither lose nor duplicate records when restarted after a failure.

All test data, including the corrupt records, is synthetic.
"""

from contextlib import contextmanager
from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from nearkin import filesystem
from nearkin.jobs.article_updates import ARTICLES
from nearkin.operators.names.members import distinct_members
from nearkin.plans.skew import SHARD_ROWS
from nearkin.queries.streams import stream_fingerprint_ingest
from nearkin.sources.catalog import stream_table
from nearkin.sources.lines import (
    parse_fingerprint_lines,
    read_daily_folders,
    stream_daily_folders,
)
from nearkin.sources.store import Store
from nearkin.streaming import articles, ingest, names
from nearkin.streaming.batches import run_available_batches
from tests.helpers import assert_rows, create_df, read_text_lines, write_text
from tests.samples import delivery, utc_timestamp, write_table, write_tables

DAY = date(2024, 3, 1)
parametrize_commit_state = pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)


class StreamHarness:
    """Manage the landing directory, input stream and store root for one input table."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.table = table
        self.root = str(base_dir / "root")
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        self.numbers = count()
        self.stream = stream_table(spark, str(self.landing), table)

    def land(self, rows):
        write_table(self.landing / f"{next(self.numbers)}.parquet", self.table, rows)

    def read(self, table):
        return Store(self.spark, self.root).read(table)


@contextmanager
def crash_in(function, completed):
    """Inject a failure into the named filesystem function and assert that the streaming query fails.

    The first call raises after taking effect if ``completed`` is true, and before otherwise.
    For ``move``, only calls that move staged files fail.
    """
    original = getattr(filesystem, function)

    def inject_failure(spark, path, *args):
        if function == "move" and "/staged/" not in path:
            return original(spark, path, *args)
        if completed:
            original(spark, path, *args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(filesystem, function, inject_failure)
        yield


@parametrize_commit_state
def test_ingest_writes_articles_and_rejected_lines_exactly_once(
    spark, tmp_path, committed
):
    landing_dir = tmp_path / "landing"
    root = str(tmp_path / "root")
    write_text(
        landing_dir / "dt=20240301" / "first",
        ["a\t7\t20240301", "a\t007\t20240301", "junk"],
    )
    writer = ingest.ingest_fingerprint_lines(
        stream_daily_folders(spark, str(landing_dir)), root
    )
    run_available_batches(writer)
    write_text(
        landing_dir / "dt=20240309" / "second",
        ["a\t7\t20240301", "b\t8\t20240301", "junk"],
    )
    with crash_in("create_text", committed):
        run_available_batches(writer)
    run_available_batches(writer)
    assert_rows(Store(spark, root).read(ARTICLES), [("a", 7, DAY), ("b", 8, DAY)])
    rejected = [("20240301", "junk", "malformed"), ("20240309", "junk", "malformed")]
    assert_rows(Store(spark, root).read(ingest.REJECTED_LINES), rejected)


@pytest.mark.parametrize(
    ("function", "completed"),
    [("create_text", False), ("move", True)],
    ids=["staged", "half moved"],
)
def test_posts_are_written_to_daily_partitions_exactly_once(
    spark, tmp_path, function, completed
):
    harness = StreamHarness(spark, tmp_path, "posts")
    output_dir = tmp_path / "folders"
    posts = [
        (1, "a", utc_timestamp(DAY), "same text"),
        (2, "a", utc_timestamp(DAY, 23), "Text, same."),
        (3, "b", utc_timestamp(DAY, 24), "other"),
    ]
    writer = ingest.write_posts_to_daily_folders(
        harness.stream, harness.root, str(output_dir)
    )
    posts += [(4, "tab\tbed", utc_timestamp(DAY), "words"), (5, "a", None, "words")]
    harness.land(posts)
    with crash_in(function, completed):
        run_available_batches(writer)
    harness.land(posts)
    run_available_batches(writer)
    assert [
        len(read_text_lines(output_dir / partition))
        for partition in ("dt=20240301", "dt=20240302")
    ] == [2, 1]
    assert read_text_lines(output_dir) == sorted(
        row.line for row in harness.read(ingest.POST_LINES).collect()
    )
    assert_rows(
        parse_fingerprint_lines(read_daily_folders(spark, str(output_dir))).select(
            "status"
        ),
        [("ok",)] * 3,
    )
    assert_rows(
        harness.read(ingest.REJECTED_POSTS).select("post_id", "status"),
        [(4, "bad_account"), (5, "no_day")],
    )


def test_live_matching_retains_articles_until_match_window_expires(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "fingerprints")
    expired = (
        "expired",
        7,
        DAY - timedelta(10),
    )
    source = ("source", 7, DAY - timedelta(9))
    near_duplicate = ("copy", 6, DAY - timedelta(3))
    writer = articles.match_articles(harness.stream, harness.root)
    harness.land(
        [
            delivery(expired),
            delivery(source),
            delivery(("today", -1, DAY), hours_later=1),
        ]
    )
    run_available_batches(writer)
    assert_rows(harness.read(ARTICLES).select("account_id"), [("source",), ("today",)])
    too_late = delivery(("too late", 6, DAY - timedelta(4)), hours_later=4 * 24 + 2)
    harness.land(
        [
            delivery(near_duplicate, hours_later=3 * 24 + 2),
            too_late,
            ("corrupt", "x", "20240301", utc_timestamp(DAY, 2)),
        ]
    )
    with crash_in("create_text", completed=True):
        run_available_batches(writer)
    run_available_batches(writer)
    assert_rows(
        harness.read(articles.LIVE_PAIRS),
        [(*source, *expired, 0), (*near_duplicate, *source, 1)],
    )
    assert_rows(
        harness.read(articles.QUARANTINED_DELIVERIES).select("account_id", "status"),
        [("too late", "untimely"), ("corrupt", "bad_hash")],
    )


def test_late_original_reclassifies_existing_article_as_repeat(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "fingerprints")
    writer = articles.count_repeats(harness.stream, harness.root)
    harness.land([delivery(("copier", 7, DAY))])
    run_available_batches(writer)
    assert_rows(harness.read(articles.DAILY_COUNTS), [(DAY, "copier", 1, 0)])
    harness.land(
        [
            delivery(("writer", 6, DAY - timedelta(6)), hours_later=9000),
            delivery(("copier", 7, DAY)),
        ]
    )
    with crash_in("create_text", completed=False):
        run_available_batches(writer)
    run_available_batches(writer)
    assert_rows(
        harness.read(articles.DAILY_COUNTS),
        [(DAY, "copier", 1, 1), (DAY - timedelta(6), "writer", 1, 0)],
    )


def test_bucket_warnings_are_updated_after_each_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "fingerprints")
    bucket_articles = [
        ("a", 9 << 48 | n * 0x0001_0001_0001, DAY + timedelta(offset))
        for n, offset in enumerate([0, 5, 6])
    ]
    writer = articles.watch_buckets(
        harness.stream, harness.root, warn_size=2, crowded_size=3
    )
    harness.land([delivery(article) for article in bucket_articles[:2]])
    run_available_batches(writer)
    assert_rows(
        harness.read(articles.WARNINGS),
        [(DAY + timedelta(end), 1, 9, 2, False) for end in (5, 6)],
    )
    harness.land([delivery(article) for article in bucket_articles])
    run_available_batches(writer)
    expected = [
        (DAY + timedelta(end), 1, 9, 3 if end == 6 else 2, end == 6)
        for end in range(5, 12)
    ]
    assert_rows(harness.read(articles.WARNINGS), expected)


@parametrize_commit_state
def test_bursts_accumulate_across_batches_and_evict_state_for_closed_days(
    spark, tmp_path, committed
):
    harness = StreamHarness(spark, tmp_path, "fingerprints")
    writer = articles.watch_bursts(harness.stream, harness.root, min_deliveries=3)
    harness.land(
        [delivery((account_id, 7, DAY), 9) for account_id in "ab"]
        + [delivery(("a", 8, DAY), 9)]
    )
    with crash_in("create_text", committed):
        run_available_batches(writer)
    run_available_batches(writer)
    assert harness.read(articles.BURSTS).isEmpty()
    harness.land([delivery(("c", 7, DAY), 23), delivery(("d", 7, DAY), 30)])
    query = run_available_batches(writer)
    assert_rows(
        harness.read(articles.BURSTS).select("load_day", "simhash", "n_deliveries"),
        [(DAY, 7, 3)],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_late_delivery_for_closed_day_is_recorded_once_and_excluded_from_bursts(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "fingerprints")
    writer = articles.watch_bursts(harness.stream, harness.root, min_deliveries=2)
    harness.land(
        [
            delivery(("a", 7, DAY), 9),
            delivery(("b", 7, DAY), 9),
            delivery(("c", 7, DAY), 30),
        ]
    )
    run_available_batches(writer)
    assert harness.read(articles.UNCOUNTED_DELIVERIES).isEmpty()
    harness.land([delivery(("late", 7, DAY), 10), delivery(("d", 7, DAY), 25)])
    with crash_in("create_text", completed=True):
        run_available_batches(writer)
    run_available_batches(writer)
    assert_rows(
        harness.read(articles.UNCOUNTED_DELIVERIES).select("account_id", "load_day"),
        [("late", DAY)],
    )
    assert_rows(
        harness.read(articles.BURSTS).select("load_day", "n_deliveries"),
        [(DAY, 2), (DAY + timedelta(1), 2)],
    )


def test_skewed_reported_hash_is_counted_in_every_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "fingerprints")
    reports_df = create_df(
        spark,
        [(report_id, "7") for report_id in range(SHARD_ROWS + 1)],
        "reported_hashes",
    )
    writer = articles.count_reported_hits(harness.stream, reports_df, harness.root)
    for account_id in "ab":
        harness.land([delivery((account_id, 6, DAY))])
        run_available_batches(writer)
    assert_rows(
        harness.read(articles.TALLIES).groupBy("n_accounts").count(),
        [(2, SHARD_ROWS + 1)],
    )


def test_redelivery_updates_first_seen_time_without_changing_hit_counts(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "fingerprints")
    reports_df = create_df(
        spark,
        [(1, "7"), (2, "007"), (3, "junk"), (4, str(2**63 - 1))],
        "reported_hashes",
    )
    writer = articles.count_reported_hits(harness.stream, reports_df, harness.root)
    for rows in (
        [delivery(("a", 7, DAY), 9), delivery(("a", 6, DAY), 9)],
        [delivery(("a", 7, DAY), 2)],
    ):
        harness.land(rows)
        run_available_batches(writer)
    hit_counts = (
        harness.read(articles.TALLIES)
        .drop("shard")
        .orderBy("report_id")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values()) for row in hit_counts] == [
        (1, 2, 1, utc_timestamp(DAY, 2)),
        (2, 2, 1, utc_timestamp(DAY, 2)),
    ]


@parametrize_commit_state
def test_out_of_order_change_is_counted_without_overwriting_latest_nickname(
    spark, tmp_path, committed
):
    harness = StreamHarness(spark, tmp_path, "nickname_changes")
    latest_change = (1, "a", "newest", False, utc_timestamp(DAY, 5))
    writer = names.track_nicknames(harness.stream, harness.root)
    harness.land([latest_change, (2, "b", "meaningless", True, utc_timestamp(DAY))])
    with crash_in("create_text", committed):
        run_available_batches(writer)
    harness.land([latest_change, (3, " a ", "older", False, utc_timestamp(DAY))])
    run_available_batches(writer)
    current_df = harness.read(names.CURRENT_NICKNAMES).drop("changed_at", "shard")
    assert_rows(current_df, [("a", "newest", False, 1, 2), ("b", None, True, 2, 1)])


def test_redelivered_change_does_not_duplicate_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "nickname_changes")
    members_df = distinct_members(
        create_df(spark, [("a", "Tea House"), ("b", "teahouses")], "accounts")
    )
    writer = names.alert_on_lookalikes(harness.stream, members_df, harness.root)
    for _ in range(2):
        harness.land(
            [
                (1, "b", "Tea Horse", False, utc_timestamp(DAY)),
                (2, "c", "Tea House", True, utc_timestamp(DAY)),
            ]
        )
        run_available_batches(writer)
    assert_rows(
        harness.read(names.ALERTS).drop("changed_on"),
        [(1, "a", "teahouse", "b", "teahorse", 1)],
    )


def test_replayed_lines_with_line_breaks_are_quarantined_once(spark, tmp_path):
    invalid_rows = [
        ("junk", "20240301"),
        ("a\t7\r\t20240301", "20240301"),
        ("b\t8\n\t20240303", "20240303"),
    ]
    tables = write_tables(
        tmp_path, {"fingerprint_lines": [*invalid_rows, ("c\t9\t20240301", "20240302")]}
    )
    assert_rows(
        stream_fingerprint_ingest(spark, tables, f"{tmp_path}/root"), [("c", 9, DAY)]
    )
    assert_rows(
        Store(spark, f"{tmp_path}/root")
        .read(ingest.REJECTED_LINES)
        .select("line", "partition_dt"),
        invalid_rows,
    )


def test_nickname_batch_reads_only_affected_shards(spark, tmp_path, monkeypatch):
    harness = StreamHarness(spark, tmp_path, "nickname_changes")
    shards_read = []
    original_read = Store.read
    harness.land(
        [(i, f"u{i}", "first name", False, utc_timestamp(DAY)) for i in range(40)]
    )
    run_available_batches(
        names.track_nicknames(harness.stream, harness.root, shards=1000)
    )
    assert len(Store(spark, harness.root).partitions(names.CURRENT_NICKNAMES)) > 32

    def spy_on_read(store, table, partitions=None):
        if table == names.CURRENT_NICKNAMES:
            shards_read.append(partitions)
        return original_read(store, table, partitions)

    monkeypatch.setattr(Store, "read", spy_on_read)
    harness.land([(40, "u7", "second name", False, utc_timestamp(DAY, 1))])
    run_available_batches(names.track_nicknames(harness.stream, harness.root))
    assert [len(shards) for shards in shards_read] == [1]
    changed_df = harness.read(names.CURRENT_NICKNAMES).filter("n_changes > 1")
    assert_rows(changed_df.select("account_id", "nickname"), [("u7", "second name")])
