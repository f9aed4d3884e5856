"""Search articles for fingerprints that were reported as stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nearkin.functions.hashes import parse_hash
from nearkin.operators.articles.fingerprints import ARTICLE_KEY
from nearkin.operators.joins.hamming import hamming_join
from nearkin.plans.skew import DuplicateGroups
from nearkin.rules import ARTICLE_RULES, ArticleRules


def group_reports(reports: DataFrame) -> DuplicateGroups:
    """Group reports by hash, dropping invalid hashes. ``reports`` has ``report_id`` and a string ``simhash``."""
    parsed = reports.select("report_id", parse_hash(col("simhash")).alias("simhash"))
    return DuplicateGroups(parsed.filter("simhash IS NOT NULL"), ["simhash"])


def match_articles_by_hash(
    grouped_reports: DuplicateGroups,
    articles: DataFrame,
    rules: ArticleRules = ARTICLE_RULES,
) -> DataFrame:
    """Pair each distinct reported hash (``simhash_1``) with every article (side 2) within ``max_distance`` bits.

    No lookback limit applies, and matches are found regardless of which bits differ.
    """
    grouped_articles = DuplicateGroups(articles, ["simhash"])
    links = hamming_join(
        grouped_reports.groups.select("simhash"),
        grouped_articles.groups.select("simhash"),
        max_distance=rules.max_distance,
        bands=rules.with_full_recall().bands,
    )
    return grouped_articles.expand(links, 2)


def reported_hash_matches(
    reports: DataFrame, articles: DataFrame, rules: ArticleRules = ARTICLE_RULES
) -> DataFrame:
    """Return one row per report and article within ``max_distance`` bits of the reported hash."""
    grouped_reports = group_reports(reports)
    matches = grouped_reports.expand(
        match_articles_by_hash(grouped_reports, articles.select(*ARTICLE_KEY), rules), 1
    )
    return matches.selectExpr(
        "report_id_1 AS report_id",
        *(f"{column}_2 AS {column}" for column in ARTICLE_KEY),
        "distance",
    )
