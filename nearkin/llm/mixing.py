"""Mix sources to target weights by upsampling and downsampling their documents, using only the DataFrame API."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from nearkin.llm.batches import WORD_CHARACTER
from nearkin.plans.ordering import with_row_number
from nearkin.plans.scratch import materialize

PLAN_COLUMNS = ["source_size", "target", "rate"]

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"{WORD_CHARACTER}+")), lit(0)).cast("long")


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Weight each source by name, using ``default_weight`` for unlisted sources."""
    weight = lit(default_weight)
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), value).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Assign the weights round-robin to the sources, ordered by code point with nulls last."""
    weight = lit(list(weights))[(col("place") - 1) % len(weights)]
    order = [asc_nulls_last("source")]
    return lambda sources: with_row_number(sources, [], order, "place").withColumn(
        "weight", weight
    )


def plan_mix(
    doc_sizes: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``target`` size and the sampling ``rate`` to reach it.

    A total of ``budget`` times the sum of ``size`` is allocated by weight. Each source is capped at
    ``max_epochs`` times its size. The excess is redistributed to the others by weight, and goes unused
    only if all are capped. A source without words or without a positive weight gets a target of 0.

    Scales to any number of sources, since only a few aggregates are collected to the driver.
    """
    sizes = materialize(
        doc_sizes.groupBy("source").agg(
            coalesce(F.sum("size"), lit(0)).alias("source_size")
        )
    )
    sources = weighting(sizes).withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "room": col("source_size") * float(max_epochs),
        }
    )
    targets = sources.withColumn(
        "target",
        least("room", col("weight") * _solve_words_per_weight(sources, budget)),
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    return targets.withColumn("rate", rate).select("source", *PLAN_COLUMNS)


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words per unit of weight for uncapped sources by water-filling until no more sources hit their cap."""
    level, n_capped = 0.0, None
    while True:
        is_capped = col("room") <= col("weight") * level
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, col("room")).otherwise(0)
        )
        next_level, next_n_capped = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight")))),
            count_if(is_capped),
        ).first()
        if next_level is None or next_n_capped == n_capped:
            return level
        level = max(level, next_level)
        n_capped = next_n_capped


def sample_copy_counts(
    documents: DataFrame, plan: DataFrame, seed: int = 0
) -> DataFrame:
    """Join each row to its source's :func:`plan_mix` columns and add ``n_copies``.

    ``n_copies`` is the rate rounded down, plus one with probability equal to its fractional part. Sampling hashes
    ``doc_id`` and the seed, so it is consistent across reruns, task retries, and rows with the same or a null id.
    Null is treated as its own source, and sources missing from the plan get no copies. The plan is materialized
    first, so Spark can broadcast it if its measured size is small, and otherwise split skewed join partitions.
    """
    rates = materialize(plan).select(col("source").alias("_planned"), *PLAN_COLUMNS)
    same_source = col("source").eqNullSafe(col("_planned"))
    with_rates = (
        documents.drop("_planned", *PLAN_COLUMNS)
        .join(rates, same_source, "left")
        .drop("_planned")
    )
    uniform_sample = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(
        1 << 53
    )
    rate = coalesce("rate", lit(0.0))
    return with_rates.withColumn(
        "n_copies", floor(rate) + (uniform_sample < rate - floor(rate)).cast("long")
    )


def explode_copies(sampled: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, adding a zero-based ``copy`` index."""
    return sampled.filter("n_copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("n_copies") - 1))
    )


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus by resampling each document at its source's rate.

    Sizes are word counts, with 0 for null or empty text. Duplicate rows each count and are sampled identically. All
    columns are preserved, except that ``copy`` and those from :func:`sample_copy_counts` overwrite any of the same
    name. Empty input produces empty output.
    """
    plan = plan_mix(
        documents.select("source", word_count().alias("size")),
        weighting,
        budget,
        max_epochs,
    )
    return explode_copies(sample_copy_counts(documents, plan, seed))
