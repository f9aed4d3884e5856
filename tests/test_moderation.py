"""Tests for feed deduplication and review evidence. All accounts and verdicts are synthetic."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit, raise_error, unix_micros

from nearkin import cli
from nearkin.jobs.moderation import publish_feed, publish_review_evidence
from nearkin.jobs.names import run_name_job
from nearkin.operators.accounts import evidence
from nearkin.operators.articles.feed import deduplicate_feed
from nearkin.operators.articles.fingerprints import (
    ARTICLE_SCHEMA,
    articles_with_arrival,
)
from nearkin.operators.articles.matching import match_history
from nearkin.operators.graphs import independent
from nearkin.plans.ordering import with_prior_totals
from nearkin.queries.articles import repost_free_feed
from nearkin.sources.catalog import read_table
from tests import brute
from tests.helpers import assert_rows, create_df, read_text_lines, write_text
from tests.samples import (
    delivery,
    flip_bits,
    utc_timestamp,
    generate_story_articles,
    write_tables,
)

DAY = date(2024, 2, 20)
EDGE_SCHEMA = "node_1 bigint, node_2 bigint"


def generate_arrival_times(articles, seed=0):
    """Map each article to a random arrival timestamp, with frequent ties, some early and some days late."""
    rng = random.Random(seed)
    return {
        article: utc_timestamp(article[2], rng.choice([-12, 0, 0, 6, 12, 100, 300]))
        for article in sorted(articles)
    }


def create_arrivals_df(spark, arrivals):
    rows = [(*article, arrived_at) for article, arrived_at in arrivals.items()]
    return create_df(spark, rows, f"{ARTICLE_SCHEMA}, first_loaded_at timestamp")


def greedy_independent_set(edges):
    graph = brute.neighbours(edges)
    selected_nodes = set()
    for node in sorted(graph):
        if not graph[node] & selected_nodes:
            selected_nodes.add(node)
    return [(node,) for node in selected_nodes]


@pytest.mark.parametrize("slice_nodes", [1000, 60])
def test_greedy_independent_set_does_not_depend_on_slice_size(spark, slice_nodes):
    rng = random.Random(0)
    edges = [(node, node + rng.randint(1, 6)) for node in range(170) for _ in range(2)]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(70)]
    assert_rows(
        independent.greedy_independent_set(
            create_df(spark, edges, EDGE_SCHEMA), slice_nodes
        ),
        greedy_independent_set(edges),
    )


def test_long_chain_is_resolved_in_one_pass(spark, monkeypatch):
    sweep_calls = []
    original_sweep = independent._sweep
    monkeypatch.setattr(
        independent,
        "_sweep",
        lambda steps: sweep_calls.append(1) or original_sweep(steps),
    )
    edges = [(node, node + step) for node in range(30_000) for step in (1, 2)]
    assert_rows(
        independent.greedy_independent_set(create_df(spark, edges, EDGE_SCHEMA)),
        greedy_independent_set(edges),
    )
    assert len(sweep_calls) == 1


def test_connected_components_runs_only_on_nodes_in_dependency_chains(
    spark, monkeypatch
):
    edge_dfs = []
    original_components = independent.connected_components
    monkeypatch.setattr(
        independent,
        "connected_components",
        lambda edges_df: edge_dfs.append(edges_df) or original_components(edges_df),
    )
    edges = [(0, node) for node in range(1, 50)] + [
        (49, 50),
        (60, 61),
        (61, 62),
        (62, 63),
    ]
    assert_rows(
        independent.greedy_independent_set(create_df(spark, edges, EDGE_SCHEMA)),
        greedy_independent_set(edges),
    )
    assert {node for edge in edge_dfs[0].collect() for node in edge} == {50, 62, 63}


def test_deduplicate_feed_equals_sequential_reference(spark):
    rng, chain_hashes = random.Random(1), [1]
    for _ in range(150):
        chain_hashes.append(flip_bits(rng, chain_hashes[-1], rng.randint(1, 3)))
    chain_articles = [
        (f"u{rng.randrange(5)}", brute.to_signed(simhash), DAY + timedelta(n // 50))
        for n, simhash in enumerate(chain_hashes)
    ]
    # The first account ID sorts first by code point but last in UTF-16.
    tied_arrivals = {
        (account_id, 2**40 - 1, DAY): utc_timestamp(DAY)
        for account_id in ("～", "\N{GRINNING FACE}")
    }
    arrivals = (
        generate_arrival_times(
            generate_story_articles(3, n_stories=60) + chain_articles
        )
        | tied_arrivals
    )
    expected = brute.feed(arrivals, brute.article_pairs(arrivals))
    assert_rows(deduplicate_feed(create_arrivals_df(spark, arrivals)), expected)
    assert 0.2 < sum(row[3] for row in expected) / len(expected) < 0.8


def test_article_matching_only_a_dropped_duplicate_is_kept(spark):
    source = ("a", 1, DAY)
    copy = ("b", 0b1111, DAY + timedelta(1))
    second_copy = ("a", 0b1111111, DAY + timedelta(2))
    feed_df = deduplicate_feed(
        create_arrivals_df(
            spark, dict.fromkeys([source, copy, second_copy], utc_timestamp(DAY))
        )
    )
    assert_rows(
        feed_df,
        [
            (*source, True, *source, 1),
            (*copy, False, *source, 0),
            (*second_copy, True, *second_copy, 0),
        ],
    )


def test_feed_equals_brute_force_on_generated_tables(spark, data_dir):
    articles_df = articles_with_arrival(read_table(spark, data_dir, "fingerprints"))
    arrivals = {
        row[:3]: row[-1]
        for row in articles_df.withColumn(
            "micros", unix_micros("first_loaded_at")
        ).collect()
    }
    assert_rows(
        repost_free_feed(spark, data_dir),
        brute.feed(arrivals, match_history(articles_df).collect()),
    )


def generate_skewed_arrivals():
    """Generate arrivals for stories, two hot hashes sent by overlapping account sets on several days, and their near-duplicates."""
    rng = random.Random(2)
    articles = generate_story_articles(4, n_stories=40, n_accounts=60)
    for simhash in (rng.getrandbits(64), rng.getrandbits(64)):
        for offset, n_senders in ((0, 40), (2, 25), (9, 8)):
            day = DAY + timedelta(offset)
            articles += [
                (f"u{sender:03}", brute.to_signed(simhash), day)
                for sender in rng.sample(range(70), n_senders)
            ]
            articles += [
                (
                    f"u{rng.randrange(80):03}",
                    brute.to_signed(flip_bits(rng, simhash, 3)),
                    day,
                )
                for _ in range(5)
            ]
    return generate_arrival_times(articles)


@pytest.mark.parametrize(
    ("crowd_size", "wholesale_pools"), [(1000, 100), (3, 2), (0, 100)]
)
def test_review_evidence_is_point_in_time_correct(
    spark, monkeypatch, crowd_size, wholesale_pools
):
    monkeypatch.setattr(evidence, "WHOLESALE_POOLS", wholesale_pools)
    rng = random.Random(3)
    arrivals = generate_skewed_arrivals()
    pairs = brute.article_pairs(arrivals)
    reviews = [
        (
            n,
            f"u{rng.randrange(85):03}",
            utc_timestamp(DAY, 6 * rng.randrange(-20, 90)),
            None,
        )
        for n in range(400)
    ]
    reviews += [
        (400, *reviews[0][1:3], True),
        (401, " u001", utc_timestamp(DAY, 999), False),
    ]
    expected = [
        (
            review_id,
            *brute.scorecard(
                account_id,
                {article for article in arrivals if arrivals[article] < reviewed_at},
                pairs,
            ),
        )
        for review_id, account_id, reviewed_at, _ in reviews
    ]
    reviews = create_df(spark, [*reviews, (402, None, None, None)], "account_reviews")
    evidence_df = evidence.review_evidence(
        reviews, create_arrivals_df(spark, arrivals), crowd_size=crowd_size
    )
    assert_rows(
        evidence_df.drop("account_id", "reviewed_at", "abusive"),
        [*expected, (402, 0, 0, 0, 0, 0, None, 0)],
    )


def test_partners_in_large_group_are_counted_without_enumerating_pairs(
    spark, monkeypatch
):
    join_row_counts = []
    original_fan_out = evidence.fan_out
    monkeypatch.setattr(
        evidence,
        "fan_out",
        lambda *args: join_row_counts.append(original_fan_out(*args).count())
        or original_fan_out(*args),
    )
    arrivals = {
        (f"u{sender}", 1, DAY): utc_timestamp(DAY, sender) for sender in range(3000)
    }
    reviews = [
        (sender, f"u{sender}", utc_timestamp(DAY, sender + 5), None)
        for sender in range(2990)
    ]
    evidence_df = evidence.review_evidence(
        create_df(spark, reviews, "account_reviews"),
        create_arrivals_df(spark, arrivals),
    )
    assert_rows(
        evidence_df.select("review_id", "n_partners"),
        [(sender, sender + 4) for sender in range(2990)],
    )
    assert sum(join_row_counts) == 3000


def test_running_totals_carry_across_partitions_of_hot_key(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events_df = spark.range(5000).selectExpr(
        "if(id % 10 = 0, 'rare', 'hot') AS key", "id div 2 AS at", "1 AS n"
    )
    cutoffs_df = create_df(
        spark,
        [("hot", 0), ("hot", 1000), ("hot", 9999), ("rare", 1000), ("new", 5)],
        "key string, at bigint",
    )
    expected = [
        ("hot", 0, 0),
        ("hot", 1000, 1800),
        ("hot", 9999, 4500),
        ("rare", 1000, 200),
        ("new", 5, 0),
    ]
    assert_rows(with_prior_totals(cutoffs_df, events_df, ["key"], "at"), expected)


def test_cli_rerun_overwrites_output_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    source = ("a", 7, DAY)
    copy = ("b", 7, DAY + timedelta(1))
    for articles in ([source, copy], [copy]):
        tables = {
            "fingerprints": list(map(delivery, articles)),
            "account_reviews": [(1, "b", utc_timestamp(DAY, 99), True)],
        }
        for job in ("publish-feed", "review-evidence"):
            cli.main(
                [
                    job,
                    "--input",
                    write_tables(tmp_path, tables),
                    "--output",
                    f"{tmp_path}/out",
                ]
            )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/feed").select("account_id", "dt"),
        [copy[::2]],
    )
    assert spark.read.parquet(f"{tmp_path}/out/held_back/dt={copy[2]}").isEmpty()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/review_evidence").select(
            "n_articles", "n_borrowed"
        ),
        [(1, 0)],
    )


def test_unreachable_output_path_is_rejected_before_reading_input(spark):
    failing_df = spark.range(1).select(raise_error(lit("the input was read")))
    for publish in (
        lambda output_dir: publish_feed(failing_df, output_dir),
        lambda output_dir: publish_review_evidence(failing_df, failing_df, output_dir),
        lambda output_dir: run_name_job(spark, "missing", output_dir, "run"),
    ):
        with pytest.raises(ValueError, match="cannot reach"):
            publish("nowhere://bucket/out")


def test_output_path_resolves_through_session_viewfs_mount_table(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./out", tmp_path.as_uri()
    )
    deliveries_df = create_df(
        spark, [delivery(("a", 7, DAY)), delivery(("b", 7, DAY))], "fingerprints"
    )
    feed_df = publish_feed(deliveries_df, "viewfs://tests/out")
    assert_rows(feed_df.select("account_id", "kept"), [("a", True), ("b", False)])
    write_text(
        tmp_path / "export" / "part.txt",
        [f"{number}\tcommon name" for number in range(400)],
    )
    run_name_job(spark, f"{tmp_path}/export", "viewfs://tests/out", "run")
    assert read_text_lines(tmp_path / "oversized_blocks" / "run")[0].startswith(
        "(400,com,0:commonname "
    )
