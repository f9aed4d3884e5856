"""Flag days on which an account's article volume or repeat share is far above its baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    hypot,
    lit,
    log,
    sqrt,
    var_pop,
    when,
)

from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates

# Pseudo-counts that smooth an account's baseline towards the global one, to stabilize short histories.
PRIOR_DAYS = 1
PRIOR_ARTICLES = 2


def anomaly_scores(
    activity: DataFrame,
    history_days: int = 28,
    min_active_days: int = 3,
    threshold: float = 3.0,
) -> DataFrame:
    """Score each of an account's active days against its previous ``history_days`` active days, however old.

    ``volume_score`` compares the day's article count with the account's ``usual_articles`` per active
    day, adjusted for overdispersion. ``copy_score`` compares the day's share of repeats
    with its ``usual_repeat_share``. Both are one-sided likelihood-ratio tests expressed as
    z-scores, and ``score`` combines them. A day is ``flagged`` if its score is at least ``threshold``
    and the account has at least ``min_active_days`` of history.

    Scores never depend on later days, so appending days does not change them. ``activity`` has one
    row per account and day, which bounds the size of the window partitions.
    """
    articles = col("n_articles")
    repeats = col("n_repeats")
    usual_articles = col("usual_articles")
    usual_share = col("usual_repeat_share")
    past_exposure = col("past_articles") + PRIOR_ARTICLES
    volume_deviance = _poisson_deviance(
        articles, lit(1), usual_articles, col("n_active_days") + PRIOR_DAYS
    )
    repeat_deviance = _poisson_deviance(repeats, articles, usual_share, past_exposure)
    original_deviance = _poisson_deviance(
        articles - repeats, articles, 1 - usual_share, past_exposure
    )
    return (
        _with_account_baseline(materialize(activity), history_days)
        .withColumn(
            "volume_score",
            _one_sided_z_score(
                articles > usual_articles, volume_deviance / col("dispersion")
            ),
        )
        .withColumn(
            "copy_score",
            _one_sided_z_score(
                repeats / articles > usual_share, repeat_deviance + original_deviance
            ),
        )
        .withColumn("score", hypot("volume_score", "copy_score"))
        .withColumn(
            "flagged",
            (col("score") >= threshold) & (col("n_active_days") >= min_active_days),
        )
        .drop("past_articles", "dispersion", "typical_articles", "typical_share")
    )


def _with_account_baseline(activity: DataFrame, history_days: int) -> DataFrame:
    """Add the account's baseline statistics, computed over the active days preceding each row."""
    typical_articles = col("typical_articles")
    typical_share = col("typical_share")
    history = (
        Window.partitionBy("account_id").orderBy("dt").rowsBetween(-history_days, -1)
    )
    n_days = F.count("*").over(history)
    articles, repeats = (
        coalesce(F.sum(column).over(history), lit(0))
        for column in ("n_articles", "n_repeats")
    )
    return join_aggregates(
        activity, _global_daily_baseline(activity), ["dt"]
    ).withColumns(
        {
            "n_active_days": n_days,
            "past_articles": articles,
            "usual_articles": (articles + PRIOR_DAYS * typical_articles)
            / (n_days + PRIOR_DAYS),
            "usual_repeat_share": (repeats + PRIOR_ARTICLES * typical_share)
            / (articles + PRIOR_ARTICLES),
            "dispersion": greatest(
                var_pop("n_articles").over(history) / avg("n_articles").over(history),
                lit(1.0),
            ),
        }
    )


def _global_daily_baseline(activity: DataFrame) -> DataFrame:
    """For each day, average the article count and repeat share over all accounts' earlier active days.

    The article count uses a geometric mean to limit the effect of outliers. The window runs over one row per day.
    """
    daily_totals = activity.groupBy("dt").agg(
        F.count("*").alias("n_accounts"),
        expr("sum(cast(ln(n_articles) AS decimal(20, 9))) AS log_articles"),
        expr("sum(cast(n_repeats / n_articles AS decimal(20, 9))) AS shares"),
    )
    history = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    log_articles, share = (
        coalesce(
            F.sum(column).over(history).cast("double")
            / F.sum("n_accounts").over(history),
            lit(0.0),
        )
        for column in ("log_articles", "shares")
    )
    return daily_totals.select(
        "dt", exp(log_articles).alias("typical_articles"), share.alias("typical_share")
    )


def _poisson_deviance(
    count: Column, exposure: Column, past_rate: Column, past_exposure: Column
) -> Column:
    """Return twice the log-likelihood ratio of separate current and past Poisson rates against a pooled rate."""
    past_count = past_rate * past_exposure
    pooled_rate = (count + past_count) / (exposure + past_exposure)
    current_term, past_term = (
        when(
            events > 0, events * log(events / (period_exposure * pooled_rate))
        ).otherwise(0.0)
        for events, period_exposure in ((count, exposure), (past_count, past_exposure))
    )
    return 2 * (current_term + past_term)


def _one_sided_z_score(is_higher: Column, deviance: Column) -> Column:
    return when(is_higher, sqrt(greatest(deviance, lit(0.0)))).otherwise(0.0)
