from collections import Counter
from datetime import date, timedelta

import duckdb
import pytest

from nearkin.operators import estimates
from nearkin.queries import accounts, articles, inputs, names
from nearkin.queries.inputs_sql import ARTICLES, DELIVERIES, MEMBERS, build_match_ctes
from tests import brute
from tests.helpers import create_article_df, assert_rows, collect_row_counts, create_df
from tests.samples import generate_story_articles


@pytest.fixture(scope="module")
def exact(data_dir):
    with duckdb.connect() as connection:
        for table in ("accounts", "fingerprints"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        yield lambda query: connection.sql(query).fetchall()


def test_daily_and_weekly_distinct_counts_are_within_five_percent(
    spark, data_dir, exact
):
    rows = exact(f"WITH {DELIVERIES} SELECT dt, account_id, simhash FROM deliveries")
    actual = articles.approx_daily_distincts(spark, data_dir).collect()
    assert {row.dt: row.n_rows for row in actual} == Counter(row[0] for row in rows)
    for day, _, *estimated in actual:
        expected = [
            len(
                {
                    row[col_index]
                    for row in rows
                    if 0 <= (day - row[0]).days < window_days
                }
            )
            for window_days in (1, 7)
            for col_index in (1, 2)
        ]
        assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def assert_heavy_keys(heavy_hitters, exact_counts):
    total = exact_counts.total()
    assert {row.block_key for row in heavy_hitters} >= {
        key for key, count in exact_counts.items() if count >= total / 200
    }
    for key, estimate, n_total in heavy_hitters:
        assert n_total == total
        assert exact_counts[key] >= total / 400
        assert abs(estimate - exact_counts[key]) <= total / 400


def test_heavy_hitter_prefixes_are_within_error_bounds(spark, data_dir, exact):
    exact_counts = Counter(
        key for (key,) in exact(f"WITH {MEMBERS} SELECT block_key FROM cleaned")
    )
    assert_heavy_keys(
        names.approx_heavy_prefixes(spark, data_dir).collect(), exact_counts
    )


def test_prefix_at_frequency_threshold_is_detected_among_rare_prefixes(spark):
    prefix_expr = "CASE WHEN id % 200 = 0 THEN '###' WHEN id % 500 = 1 THEN '+++' ELSE lpad(conv(id, 10, 36), 3, '0') END"
    accounts_df = spark.range(0, 46_000, 1, 3).selectExpr(
        "string(id) AS account_id", f"lower({prefix_expr}) || 'name' AS nickname"
    )
    assert_heavy_keys(
        estimates.heavy_hitter_prefixes(accounts_df).collect(),
        Counter(row.nickname[:3] for row in accounts_df.collect()),
    )


def test_reach_is_within_ten_percent(spark, data_dir, exact):
    graph = brute.neighbours(
        exact(
            f"WITH {ARTICLES}, {build_match_ctes(6)} SELECT account_id_1, account_id_2 FROM matches"
        )
    )
    actual = accounts.approx_account_reach(spark, data_dir).collect()
    assert {row.account_id: row.n_neighbours for row in actual} == {
        node: len(neighbours) for node, neighbours in graph.items()
    }
    expected_reach = {
        node: len(neighbours.union(*(graph[neighbour] for neighbour in neighbours)))
        for node, neighbours in graph.items()
    }
    assert {row.account_id: row.est_reach for row in actual} == pytest.approx(
        expected_reach, rel=0.1, abs=2
    )


def test_pair_volume_is_exact_for_small_input(spark):
    rows = generate_story_articles(seed=9) + [
        (f"copy{n}", 77, date(2024, 3, 1) + timedelta(10 * (n % 3))) for n in range(90)
    ]
    expected = [(days, len(brute.article_pairs(rows, days))) for days in (0, 6, 13, 29)]
    assert_rows(
        estimates.estimate_pair_volume(create_article_df(spark, rows)), expected
    )


def test_sampled_pair_volume_is_within_tolerance_and_deterministic(
    spark, data_dir, exact
):
    lags = [
        lag
        for (lag,) in exact(
            f"WITH {ARTICLES}, {build_match_ctes(29)} SELECT dt_1 - dt_2 FROM matches"
        )
    ]
    expected = {days: sum(lag <= days for lag in lags) for days in (0, 6, 13, 29)}
    assert dict(articles.approx_pair_volume(spark, data_dir).collect()) == expected
    articles_df = inputs.articles(spark, data_dir)
    estimate_df, rerun_df = (
        estimates.estimate_pair_volume(df, pilot_articles=1000)
        for df in (articles_df, articles_df.repartition(3))
    )
    assert dict(estimate_df.collect()) != expected
    assert dict(estimate_df.collect()) == pytest.approx(expected, rel=0.1)
    assert collect_row_counts(rerun_df) == collect_row_counts(estimate_df)


def test_estimates_handle_empty_input(spark):
    assert_rows(
        estimates.estimate_pair_volume(create_article_df(spark, [])),
        [(0, 0), (6, 0), (13, 0), (29, 0)],
    )
    assert estimates.estimate_daily_distinct_counts(
        create_article_df(spark, [])
    ).isEmpty()
    assert estimates.heavy_hitter_prefixes(
        create_df(spark, [("a", None)], "accounts")
    ).isEmpty()
