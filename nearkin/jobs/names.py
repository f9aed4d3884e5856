"""The name job: read a text export of accounts and publish similar-name pairs and a report of common prefixes.

Output layout under the output directory::

    name_pairs/<run id>/part-*.txt
    oversized_blocks/<run id>/report.txt
    top_blocks/<run id>/part-*.txt

A rerun with the same run id overwrites that run's output.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nearkin import filesystem
from nearkin.operators.names.diagnostics import top_blocks
from nearkin.operators.names.matching import similar_names
from nearkin.operators.names.members import distinct_members, oversized_members
from nearkin.plans.concurrency import run_concurrently
from nearkin.plans.scratch import materialize
from nearkin.rules import NAME_RULES, NameRules
from nearkin.sources.lines import parse_account_lines, read_lines
from nearkin.sources.reports import (
    name_pair_line,
    write_block_report,
    write_lines,
    write_top_blocks,
)


class NameJobOutput(NamedTuple):
    """The output of a run: the pairs with their text ``line``, and the skipped members of oversized blocks."""

    pairs: DataFrame
    oversized: DataFrame


def read_members(
    spark: SparkSession, input_dir: str, rules: NameRules = NAME_RULES
) -> DataFrame:
    """Read and materialize the distinct members of an account export. Malformed lines are skipped."""
    accounts = parse_account_lines(read_lines(spark, input_dir)).select(
        "account_id", "nickname"
    )
    return materialize(distinct_members(accounts, rules))


def publish_name_pairs(
    members: DataFrame, output_dir: str, run_id: str, rules: NameRules = NAME_RULES
) -> DataFrame:
    """Write the similar-name pairs as text, and return them with their ``line``."""
    return write_lines(
        similar_names(members, rules),
        name_pair_line(),
        f"{output_dir}/name_pairs",
        run_id,
    )


def publish_oversized_blocks(
    members: DataFrame, output_dir: str, run_id: str, rules: NameRules = NAME_RULES
) -> DataFrame:
    """Write a report of the blocks too large for pairwise comparison, and return their members."""
    oversized = oversized_members(members, rules)
    write_block_report(oversized, f"{output_dir}/oversized_blocks", run_id)
    return oversized


def publish_top_blocks(
    members: DataFrame, output_dir: str, run_id: str, rules: NameRules = NAME_RULES
) -> DataFrame:
    """Write the ranked list of the largest blocks, and return it."""
    largest_blocks = materialize(top_blocks(members, rules))
    write_top_blocks(largest_blocks, f"{output_dir}/top_blocks", run_id)
    return largest_blocks


def run_name_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    rules: NameRules = NAME_RULES,
) -> NameJobOutput:
    """Publish the similar-name pairs and the oversized block report for an account export.

    Fails before reading the export if the report cannot be written to the output folder.
    """
    filesystem.create_folder(spark, output_dir)
    filesystem.resolve_pyarrow_uri(spark, output_dir)
    members = read_members(spark, input_dir, rules)
    steps = (publish_name_pairs, publish_oversized_blocks)
    return NameJobOutput(
        *run_concurrently(
            spark, [partial(step, members, output_dir, run_id, rules) for step in steps]
        )
    )
