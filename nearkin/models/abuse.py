"""Score how closely an account's posting behaviour resembles that of accounts confirmed to rely on copied content."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from nearkin.functions.days import day_start_timestamp
from nearkin.models.scoring import Training, fit, publish, with_score
from nearkin.operators.accounts.groups import get_latest_verdicts
from nearkin.plans.scratch import materialize
from nearkin.sources.tables import write_table

# Shares are smoothed by adding 1 to the denominator, so one copy in one article does not look like habitual copying.
FEATURES = {
    "volume": "ln(n_articles)",
    "copied_share": "(1 - originality) * n_articles / (n_articles + 1)",
    "borrowed_share": "n_borrowed / (n_articles + 1)",
    "sameday_share": "n_sameday / (n_articles + 1)",
    "lent_share": "n_lent / (n_articles + 1)",
    "self_share": "n_self / (n_articles + 1)",
    "net_borrowing": "(n_borrowed + n_sameday - n_lent) / (n_articles + 1)",
}


def with_behaviour_features(scorecards: DataFrame) -> DataFrame:
    """Add the model's features to originality scorecards."""
    return scorecards.withColumns(
        {name: expr(formula) for name, formula in FEATURES.items()}
    )


def score_accounts(model: PipelineModel, scorecards: DataFrame) -> DataFrame:
    """Return each account's ``score``, the predicted probability (0 to 1) that it is abusive."""
    return with_score(model, with_behaviour_features(scorecards)).select(
        "account_id", "score"
    )


def train_abuse_model(
    scorecards: DataFrame,
    reviews: DataFrame,
    holdout_start: date | str,
    output_dir: str,
) -> Training:
    """Train on accounts last reviewed before ``holdout_start``, save the model, and write ``scores`` for all accounts.

    An account's ``role`` is ``train``, ``test`` if its latest verdict is on or after that date, or ``unreviewed``.
    """
    before_holdout = col("reviewed_at") < day_start_timestamp(holdout_start)
    role = (
        when(before_holdout, "train")
        .when(~before_holdout, "test")
        .otherwise("unreviewed")
    )
    features_with_verdicts = with_behaviour_features(scorecards).join(
        get_latest_verdicts(reviews), "account_id", "left"
    )
    accounts = materialize(features_with_verdicts.withColumn("role", role))
    model = fit(accounts.filter("role = 'train'"), list(FEATURES), "abusive")
    scored = materialize(
        with_score(model, accounts).select("account_id", "role", "score", "abusive")
    )
    metrics = publish(model, scored.filter("role = 'test'"), "abusive", output_dir)
    return Training(
        model, write_table(scored.drop("abusive"), output_dir, "scores"), metrics
    )
