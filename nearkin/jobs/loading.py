"""Load raw exports and deliveries into typed tables, quarantining invalid rows with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nearkin.functions.labels import is_ok
from nearkin.operators.articles.fingerprints import (
    ARTICLE_KEY,
    articles_with_arrival,
    rejected_deliveries,
)
from nearkin.plans.scratch import materialize
from nearkin.sources.lines import parse_account_lines, parse_fingerprint_lines
from nearkin.sources.tables import write_partitioned, write_table

# Statuses that indicate a corrupt export rather than an article with a missing field.
CORRUPT_STATUSES = ("malformed", "bad_hash")


class CorruptLinesError(ValueError):
    """Raised when a strict load finds lines that are malformed or have an unparseable hash."""


def load_account_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the tables ``accounts`` and ``rejected_account_lines``; return every line with its status."""
    parsed = materialize(parse_account_lines(lines))
    write_table(
        parsed.filter(is_ok()).select("account_id", "nickname"), output_dir, "accounts"
    )
    write_table(
        parsed.filter(~is_ok()).select("line", "status"),
        output_dir,
        "rejected_account_lines",
    )
    return parsed


def load_fingerprint_lines(
    lines: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write the tables ``fingerprints`` and ``rejected_fingerprint_lines``; return every line with its status.

    Raises:
        CorruptLinesError: If ``strict`` is set and a line is corrupt. Nothing is written then.
    """
    parsed = materialize(parse_fingerprint_lines(lines))
    if strict:
        corrupt_counts = dict(
            parsed.filter(col("status").isin(*CORRUPT_STATUSES))
            .groupBy("status")
            .count()
            .collect()
        )
        if corrupt_counts:
            raise CorruptLinesError(
                f"nothing was loaded; corrupt lines by status: {corrupt_counts}"
            )
    write_partitioned(
        parsed.filter(is_ok()).select(*ARTICLE_KEY, "partition_dt"),
        output_dir,
        "fingerprints",
        "dt",
    )
    write_table(
        parsed.filter(~is_ok()).drop(*ARTICLE_KEY),
        output_dir,
        "rejected_fingerprint_lines",
    )
    return parsed


def load_deliveries(deliveries: DataFrame, output_dir: str) -> DataFrame:
    """Write the tables ``articles`` and ``rejected_deliveries``; return the articles."""
    write_table(rejected_deliveries(deliveries), output_dir, "rejected_deliveries")
    return write_partitioned(
        articles_with_arrival(deliveries), output_dir, "articles", "dt"
    )
