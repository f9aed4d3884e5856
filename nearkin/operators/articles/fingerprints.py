"""Parse raw fingerprint deliveries, whose fields are strings, into typed articles.

An *article* has no id column: it is identified by the composite key ``(account_id, simhash, dt)``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from nearkin.functions.days import day_to_string, parse_day, get_window_days
from nearkin.functions.hashes import band_values, parse_hash
from nearkin.functions.labels import OK, first_matching_label, is_ok
from nearkin.functions.text import is_missing
from nearkin.plans.frames import with_columns_once
from nearkin.rules import ARTICLE_RULES, ArticleRules

ARTICLE_KEY = ["account_id", "simhash", "dt"]
ARTICLE_SCHEMA = "account_id string, simhash bigint, dt date"
BUCKET_KEY = ["band", "band_value"]


def valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return typed rows with a valid account, hash and date. Other columns and duplicates are preserved."""
    parsed = with_columns_once(
        deliveries, {"simhash": parse_hash(col("simhash")), "dt": parse_day(col("dt"))}
    )
    return parsed.filter("account_id <> '' AND simhash IS NOT NULL AND dt IS NOT NULL")


def with_status(deliveries: DataFrame) -> DataFrame:
    """Add a ``status`` column containing ``ok`` or the rejection reason.

    ``no_hash`` means the sender marked the article as having no text; ``bad_hash`` means the hash is corrupt.
    """
    simhash = col("simhash")
    rejection_conditions = {
        "no_hash": simhash.isNull() | simhash.rlike(r"\A(0*|-[0-9]+)\z"),
        "bad_hash": parse_hash(simhash).isNull(),
        "bad_day": parse_day(col("dt")).isNull(),
        "no_account": is_missing(col("account_id")),
    }
    return with_columns_once(
        deliveries, {"status": first_matching_label(rejection_conditions, OK)}
    )


def rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their original values and ``status``."""
    return with_status(deliveries).filter(~is_ok())


def distinct_articles(deliveries: DataFrame) -> DataFrame:
    """Deduplicate valid deliveries to one row per article."""
    return valid_deliveries(deliveries).select(*ARTICLE_KEY).distinct()


def articles_with_arrival(deliveries: DataFrame) -> DataFrame:
    """Return one row per article with its delivery count (``n_rows``) and ``first_loaded_at``."""
    by_article = valid_deliveries(deliveries).groupBy(*ARTICLE_KEY)
    return by_article.agg(
        count("*").alias("n_rows"), F.min("loaded_at").alias("first_loaded_at")
    )


def filter_lookback_window(
    deliveries: DataFrame, run_day: date | str, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Filter deliveries to a run's lookback window, comparing raw strings to allow predicate pushdown."""
    days = get_window_days(run_day, rules.lookback_days)
    return deliveries.filter(
        col("dt").between(day_to_string(days[0]), day_to_string(days[-1]))
    )


def explode_bands(df: DataFrame, rules: ArticleRules = ARTICLE_RULES) -> DataFrame:
    """Explode each row into one row per ``simhash`` band, adding ``band`` and ``band_value``."""
    return df.select("*", inline(band_values("simhash", rules.bands)))
