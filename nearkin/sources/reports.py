"""The text formats that the jobs publish, with readers for the pair files.

A run writes to ``<root>/<run id>``, and a rerun overwrites only that folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    format_string,
    get,
    lit,
    octet_length,
    split,
    struct,
)

from nearkin import filesystem
from nearkin.functions.days import format_day, parse_day
from nearkin.functions.hashes import format_hash, parse_hash
from nearkin.plans.ordering import with_row_number
from nearkin.plans.scratch import materialize, new_scratch_folder
from nearkin.sources.lines import read_lines

MAX_PAIR_FILES = 50
REPORT_FILE = "report.txt"


def name_pair_line() -> Column:
    """Format a name pair as ``id TAB name TAB id TAB name``, followed by a space and the distance."""
    pair_text = concat_ws("\t", "account_id_1", "name_1", "account_id_2", "name_2")
    return concat_ws(" ", pair_text, "distance")


def article_line(suffix: str = "") -> Column:
    """Format the columns with this suffix as ``account_id TAB simhash TAB yyyyMMdd``, with an unsigned hash."""
    return concat_ws(
        "\t",
        f"account_id{suffix}",
        format_hash(f"simhash{suffix}"),
        format_day(f"dt{suffix}"),
    )


def article_pair_line() -> Column:
    """Format an article pair as two tab-separated article lines, omitting the distance."""
    return concat_ws("\t", article_line("_1"), article_line("_2"))


def write_lines(
    df: DataFrame, line: Column, root: str, run_id: str, max_files: int = MAX_PAIR_FILES
) -> DataFrame:
    """Write a run's text files with one line per row, and return the rows with their ``line``.

    The rows are materialized first, so coalescing to ``max_files`` does not limit upstream parallelism.
    """
    folder = filesystem.reserve_output_folder(df.sparkSession, root, run_id)
    formatted = materialize(df).withColumn("line", line)
    formatted.select("line").coalesce(max_files).write.mode("overwrite").text(folder)
    return formatted


def read_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read name pairs from a folder of pair files."""
    fields = read_lines(spark, folder).select(split("line", "\t").alias("field"))
    return fields.selectExpr(
        "field[0] AS account_id_1",
        "field[1] AS name_1",
        "field[2] AS account_id_2",
        "substring_index(field[3], ' ', 1) AS name_2",
        "int(substring_index(field[3], ' ', -1)) AS distance",
    )


def read_article_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read article pairs from a folder of pair files."""
    fields = read_lines(spark, folder).select(split("line", "\t").alias("field"))
    columns = []
    for side, start_index in ((1, 0), (2, 3)):
        account_id, simhash, day = (
            get("field", start_index + offset) for offset in range(3)
        )
        columns += [
            account_id.alias(f"account_id_{side}"),
            parse_hash(simhash).alias(f"simhash_{side}"),
            parse_day(day).alias(f"dt_{side}"),
        ]
    return fields.select(*columns)


def write_top_blocks(top_blocks: DataFrame, root: str, run_id: str) -> None:
    """Write a run's ranking as one file of ``(block_size,block_key)`` lines in rank order.

    Line breaks in a key are escaped as ``\\n`` or ``\\r``, so that each block stays on one line.
    """
    escaped_key = expr(r"replace(replace(block_key, '\n', '\\n'), '\r', '\\r')")
    sorted_blocks = top_blocks.coalesce(1).sortWithinPartitions("size_rank")
    ranking = sorted_blocks.select(format_string("(%d,%s)", "block_size", escaped_key))
    ranking.write.mode("overwrite").text(
        filesystem.reserve_output_folder(top_blocks.sparkSession, root, run_id)
    )


def write_block_report(members: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write a run's report: one file with a ``(block_size,block_key,id:name id:name ...)`` line per block.

    Every block must have at least two members. Returns one row per line: ``line_number``,
    ``block_key``, ``block_size`` and the line's ``n_bytes``.

    A line can far exceed a task's memory, so it is never built as a single value. Its fragments
    are sorted globally and written in parallel, and one task then concatenates the part files.
    """
    spark = members.sparkSession
    folder = filesystem.reserve_output_folder(spark, root, run_id)
    filesystem.create_folder(spark, folder)
    folder_uri = filesystem.resolve_pyarrow_uri(spark, folder)
    entry = struct(concat_ws(":", "account_id", "name").alias("text"), "account_id")
    entries = materialize(members.select("block_key", entry.alias("entry")))
    outline = materialize(_build_report_outline(entries))
    body_dir = new_scratch_folder(spark, "report-body")
    tail_dir = new_scratch_folder(spark, "report-tail")
    _build_report_fragments(entries, outline).write.text(body_dir, lineSep=" ")
    outline.orderBy(desc("line_number")).limit(1).select("closing").write.text(tail_dir)
    filesystem.concatenate_files(
        spark,
        _list_part_files(spark, body_dir) + _list_part_files(spark, tail_dir),
        folder_uri,
        REPORT_FILE,
    )
    return outline.select("line_number", "block_key", "block_size", "n_bytes")


def _build_report_outline(entries: DataFrame) -> DataFrame:
    """Build one numbered row per report line, with its ``first`` and ``last`` entries and opening and closing text."""
    blocks = entries.groupBy("block_key").agg(
        count("*").alias("block_size"),
        F.min("entry").alias("first"),
        F.max("entry").alias("last"),
        F.sum(octet_length("entry.text") + 1).alias("entry_bytes"),
    )
    line_prefix = format_string("(%d,%s,", "block_size", "block_key")
    return with_row_number(blocks, [], ["block_key"], "line_number").withColumns(
        {
            "opening": concat(line_prefix, "first.text"),
            "closing": concat("last.text", lit(")")),
            "n_bytes": octet_length(line_prefix) + col("entry_bytes"),
        }
    )


def _build_report_fragments(entries: DataFrame, outline: DataFrame) -> DataFrame:
    """Build the report, except its final closing, as sorted fragments split at the spaces between members.

    Spark ends every row with the same separator, so each newline must be embedded in a boundary
    fragment that contains one line's closing and the next line's opening.
    """
    line_ends = outline.selectExpr(
        "line_number + 1 AS line_number", "closing AS line_end"
    )
    boundary_fragments = outline.join(line_ends, "line_number", "left").select(
        "block_key",
        col("first").alias("entry"),
        concat_ws("\n", "line_end", "opening").alias("piece"),
    )
    middle_entries = entries.join(outline, "block_key").filter(
        "entry > first AND entry < last"
    )
    fragments = boundary_fragments.unionByName(
        middle_entries.selectExpr("block_key", "entry", "entry.text AS piece")
    )
    return fragments.orderBy("block_key", "entry").select("piece")


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """List the URIs of a folder's ``part-<number>-...`` files, sorted by part number."""
    names = sorted(
        filesystem.list_names(spark, folder), key=lambda name: int(name.split("-")[1])
    )
    folder_uri = filesystem.resolve_pyarrow_uri(spark, folder)
    return [f"{folder_uri}/{name}" for name in names]
