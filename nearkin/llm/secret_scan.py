"""Scan texts for credentials using a trigram inverted index, implemented entirely with the DataFrame API."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from nearkin.llm.expressions import running_sums
from nearkin.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from nearkin.plans.skew import join_aggregates

# Each posting is a bitmap over a block of 64 consecutive document ids.
BLOCK_EXPR = "shiftright(coalesce(cast(doc_id AS long), 0), 6)"
MEMBER_BIT_EXPR = "shiftleft(1L, cast(coalesce(cast(doc_id AS long), 0) & 63 AS int))"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        kind: The name reported in the results.
        pattern: A Java regular expression. It must not match the empty string.
        group, min_length: A match whose capture ``group`` is shorter than ``min_length`` is dropped, not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("forge_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build an inverted index with one ``members`` bitmap per ``trigram`` and ``block`` of document ids.

    ASCII letters are lowercased, and each run of non-ASCII characters becomes one question mark. Postings
    are aggregated before the shuffle, and frequent trigrams are spread across their blocks. Persist the index
    to try new rules without rescanning every text. If it is not persisted, only the postings that a scan
    needs are computed, since Spark pushes the trigram filter below the aggregation.
    """
    normalized = lower(regexp_replace("text", r"[^\x00-\x7F]+", "?")).cast("binary")
    texts = documents.select(
        expr(BLOCK_EXPR).alias("block"), expr(MEMBER_BIT_EXPR).alias("member"), "text"
    )
    texts = texts.select(
        "block", "member", explode(array(normalized)).alias("folded")
    ).filter("length(folded) > 2")
    starts = texts.withColumn("start", expr("explode(sequence(1, length(folded) - 2))"))
    trigrams = starts.selectExpr(
        "cast(substring(folded, start, 3) AS string) AS trigram", "block", "member"
    )
    return trigrams.groupBy("trigram", "block").agg(bit_or("member").alias("members"))


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return the blocks that match at least one query, with a ``candidates`` array of one bitmap per query."""
    query_trigrams = sorted(
        {trigram for query in queries for trigrams in query for trigram in trigrams}
    )
    postings = map_from_entries(collect_list(struct("trigram", "members"))).alias(
        "postings"
    )
    blocks = (
        index.filter(col("trigram").isin(query_trigrams)).groupBy("block").agg(postings)
    )

    def intersect_postings(trigrams: frozenset[str]) -> Column:
        bitmaps = (
            try_element_at("postings", lit(trigram)) for trigram in sorted(trigrams)
        )
        return coalesce(
            reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), bitmaps), lit(0)
        )

    def evaluate_query(query: Query) -> Column:
        return reduce(
            lambda acc, bitmap: acc.bitwiseOR(bitmap),
            map(intersect_postings, sorted(query, key=sorted)),
        )

    evaluated = blocks.select(
        "block",
        array(*map(evaluate_query, queries)).cast("array<long>").alias("candidates"),
    )
    return evaluated.filter("exists(candidates, bitmap -> bitmap <> 0)")


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: each rule's leftmost non-overlapping matches, sorted by start and then by rule.

    Each secret has a ``kind`` and the ``start`` and ``end`` of the full match in code points. A rule runs only on
    its candidate texts from :func:`build_trigram_index`, or on all texts if it has no required trigrams.
    ``index`` may be a prebuilt index of these documents. Candidates take one bit per text and rule, and are
    materialized so that Spark broadcasts them if their actual size is small, and otherwise shuffles the texts.

    Null and empty texts have no secrets. All input rows and columns are preserved. Rows with duplicate
    or null ids share postings, which adds candidates but does not change the result.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    blocks = find_candidate_blocks(
        build_trigram_index(documents) if index is None else index,
        list(queries.values()),
    )
    with_blocks = documents.drop("_candidates").withColumn("_block", expr(BLOCK_EXPR))
    with_blocks = join_aggregates(
        with_blocks, blocks.toDF("_block", "_candidates"), ["_block"], "left"
    )

    rule_matches = []
    for rule_index, rule in enumerate(rules):
        should_extract = col("text").rlike(rule.pattern)
        if rule in queries:
            bitmap = coalesce(col("_candidates")[list(queries).index(rule)], lit(0))
            should_extract = (
                bitmap.bitwiseAND(expr(MEMBER_BIT_EXPR)) != 0
            ) & should_extract
        rule_matches.append(
            when(should_extract, _extract_matches(rule, rule_index)).otherwise(array())
        )
    sorted_matches = sort_array(concat(*rule_matches))
    secrets = transform(
        sorted_matches,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return with_blocks.withColumn("secrets", secrets).drop("_block", "_candidates")


def _extract_matches(rule: SecretRule, rule_index: int) -> Column:
    """Extract a rule's match spans from ``text``. End offsets are the cumulative sum of gap and match lengths."""
    match_lengths, group_lengths = (
        transform(regexp_extract_all("text", lit(rule.pattern), group), F.length)
        for group in (0, rule.group)
    )
    ends = running_sums(
        zip_with(
            split("text", rule.pattern),
            match_lengths,
            lambda gap, length: F.length(gap) + length,
        )
    )

    def build_span(end: Column, length: Column) -> Column:
        fields = {
            "start": end - length,
            "order": lit(rule_index),
            "end": end,
            "kind": lit(rule.kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    spans = zip_with(
        zip_with(ends, match_lengths, build_span),
        group_lengths,
        lambda span, length: when(length >= rule.min_length, span),
    )
    return array_compact(spans)
