"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages except
the last preserve their input columns, regardless of column names. Every stage processes text of any length
without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from nearkin.llm.decontamination import find_contamination
from nearkin.llm.jaccard import drop_near_duplicates
from nearkin.llm.mixing import cycling_weights, mix_sources
from nearkin.llm.queries import (
    MIX_BUDGET,
    MIX_EPOCHS,
    MIX_WEIGHTS,
    read_documents,
    read_table,
    tokenize_corpus,
)
from nearkin.llm.repetition import judge_repetition
from nearkin.plans.scratch import materialize, new_scratch_folder
from nearkin.session import build_session


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or too repetitive.

    Only the text is evaluated: rows with null or empty text are dropped, nulls in other columns are ignored,
    and duplicate rows get the same result. Text exactly at a threshold is kept.
    """
    return (
        judge_repetition(_nest_document(docs, "text"))
        .filter("kept")
        .select("document.*")
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, 80% Jaccard threshold).

    Documents are ordered by ascending id, nulls last, with ties broken by text digest. Duplicate rows are
    reduced to one. Rows with null or empty text are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Only the text is evaluated: rows with null or empty text are kept, nulls in other columns are ignored,
    and duplicate rows get the same result. Null and empty benchmark items never match. A single match drops
    the document, so no tie-breaking is needed.
    """
    flagged_docs = find_contamination(
        _nest_document(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter("NOT contaminated").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Copies keep the original id.

    A null source is treated as a separate source. Null or empty text counts as zero words but is sampled
    normally. Duplicate rows are each counted and sampled. Rows with the same source and id, including a
    null id, get the same sampling outcome.
    """
    nested_docs = _nest_document(docs, "doc_id", "text", "source")
    return mix_sources(
        nested_docs, cycling_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_EPOCHS
    ).select("document.*")


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files and return the position, length and checksum of each copy.

    Every row is written, including duplicates. Rows are ordered by id, nulls first, with ties broken by text.
    Null or empty text produces only the end-of-document token. Other columns are ignored.
    """
    return tokenize_corpus(docs, output_dir)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing to Parquet between stages.

    Stage tables and token files (under ``tokens``) are written to the new directory ``output_dir``. If it is
    omitted, they last only as long as the Spark application. The first stage drops null or empty text and the
    second drops duplicate rows. A null source is mixed as a separate source, and empty input yields no tokens.
    """
    base_dir = output_dir or new_scratch_folder(spark, "corpus")
    *filters, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for name, stage in filters:
        docs = materialize(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return materialize(
        last_stage(spark, docs, sf_dir, f"{base_dir}/tokens"), f"{base_dir}/{last_name}"
    )


def _nest_document(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and nest the full row in ``document`` to avoid collisions with operator output."""
    return docs.select(*required_cols, struct("*").alias("document"))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the stages' tables and the token files",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input, args.output)


if __name__ == "__main__":
    main()
