"""Tests for the models. All names, accounts and verdicts are synthetic."""

from datetime import date, timedelta

import numpy as np
import pytest

from nearkin.functions.days import parse_day
from nearkin.models.anomalies import anomaly_scores
from nearkin.plans.scratch import materialize
from nearkin.queries import accounts
from nearkin.sources.catalog import read_table
from tests.helpers import assert_rows, collect_row_counts, create_df

TRIM_CHARS = "".join(map(chr, range(33)))
SCORECARD_SCHEMA = "account_id string, n_articles bigint, n_borrowed bigint, n_sameday bigint, n_lent bigint"


def auc(scores_and_labels):
    """Compute ROC AUC, the probability that a positive outscores a negative, from ``(score, label)`` tuples."""
    positive_scores, negative_scores = (
        np.array([score for score, label in scores_and_labels if label is target])
        for target in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


@pytest.fixture(scope="module")
def scorecards(spark, data_dir):
    return materialize(accounts.account_originality(spark, data_dir))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("name_model"))


def test_flags_only_deviations_from_account_baseline(spark):
    activity_by_account = {
        "steady writer": [(5, 0)] * 15,
        "steady copier": [(5, 5)] * 15,
        "erratic giant": [(300, 3), (900, 9)] * 7 + [(1000, 10)],
        "turns copier": [(5, 0)] * 14 + [(5, 5)],
        "floods": [(2, 0)] * 14 + [(30, 0)],
        "newcomer": [(50, 50)],
    }
    start_date = date(2024, 2, 1)
    rows = [
        (start_date + timedelta(n), account_id, *counts)
        for account_id, history in activity_by_account.items()
        for n, counts in enumerate(history)
    ]
    scored_df = anomaly_scores(
        create_df(
            spark,
            rows,
            "dt date, account_id string, n_articles bigint, n_repeats bigint",
        )
    )
    assert scored_df.filter("score >= 0").count() == len(rows)
    flagged_df = scored_df.filter("flagged").selectExpr(
        "account_id", "dt", "copy_score > volume_score"
    )
    assert_rows(
        flagged_df,
        [
            ("turns copier", start_date + timedelta(14), True),
            ("floods", start_date + timedelta(14), False),
        ],
    )


def test_flags_spike_after_dormancy_without_changing_earlier_scores(spark):
    start_date = date(2024, 1, 1)
    schema = "dt date, account_id string, n_articles bigint, n_repeats bigint"
    baseline_rows = [(start_date + timedelta(n), "sleeper", 2, 0) for n in range(14)]
    spike_rows = [
        (start_date + timedelta(45), account_id, 200, 200)
        for account_id in ("sleeper", "newcomer")
    ]
    scored_df = anomaly_scores(create_df(spark, baseline_rows + spike_rows, schema))
    assert_rows(
        scored_df.filter("flagged").select("dt", "account_id"), [spike_rows[0][:2]]
    )
    assert collect_row_counts(
        anomaly_scores(create_df(spark, baseline_rows, schema))
    ) == collect_row_counts(scored_df.filter("n_articles = 2"))
