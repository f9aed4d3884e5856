"""Read the two text exports: UTF-8, tab-separated, without header or quoting.

* Accounts: ``account_id TAB nickname``.
* Fingerprints: ``account_id TAB simhash TAB yyyyMMdd``, in one ``dt=yyyyMMdd`` folder per arrival
  date. The folder's date is exposed as ``partition_dt``, since it can differ from the date in the line.

A line ends in LF or CRLF. A carriage return anywhere else makes it malformed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, size, split, when

from nearkin import filesystem
from nearkin.functions.days import day_to_string, parse_day
from nearkin.functions.hashes import parse_hash
from nearkin.functions.labels import OK, first_matching_label, is_ok
from nearkin.functions.text import has_line_break, trim_blanks
from nearkin.operators.articles.fingerprints import ARTICLE_KEY, with_status
from nearkin.plans.frames import with_columns_once

FOLDER_SCHEMA = "value string, dt string"


def _to_line_rows(text_df: DataFrame) -> DataFrame:
    line = expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return text_df.withColumn("value", line).withColumnsRenamed(
        {"value": "line", "dt": "partition_dt"}
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text files in a folder into a ``line`` column."""
    return _to_line_rows(spark.read.text(folder, lineSep="\n").select("value"))


def read_daily_folders(
    spark: SparkSession, root: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the daily folders into ``line`` and ``partition_dt`` columns.

    If ``days`` is given, no other folder is listed or opened. A missing daily folder is treated as empty.
    """
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(root)
    names = (
        filesystem.list_names(spark, root)
        if days is None
        else [f"dt={day_to_string(day)}" for day in days]
    )
    folders = [f"{root}/{name}" for name in names if name.startswith("dt=")]
    non_empty = [folder for folder in folders if filesystem.has_content(spark, folder)]
    if not non_empty:
        return spark.range(0).selectExpr(
            "string(NULL) AS line", "string(NULL) AS partition_dt"
        )
    return _to_line_rows(
        spark.read.schema(FOLDER_SCHEMA)
        .option("basePath", root)
        .text(non_empty, lineSep="\n")
    )


def stream_daily_folders(spark: SparkSession, root: str) -> DataFrame:
    """Stream lines from the daily folders as new files arrive."""
    return _to_line_rows(
        spark.readStream.format("text")
        .schema(FOLDER_SCHEMA)
        .option("lineSep", "\n")
        .load(root)
    )


def parse_account_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and, if it is ``ok``, a trimmed ``account_id`` and ``nickname``."""
    split_df = with_columns_once(lines, {"fields": split(trim_blanks("line"), "\t", 3)})
    n_fields = size("fields")
    error_conditions = {
        "line_break": has_line_break(col("line")),
        "blank": get("fields", 0) == "",
        "one_field": n_fields == 1,
        "extra_fields": n_fields > 2,
    }
    fields = [
        when(is_ok(), trim_blanks(get("fields", index))).alias(name)
        for index, name in enumerate(["account_id", "nickname"])
    ]
    return split_df.withColumn(
        "status", first_matching_label(error_conditions, OK)
    ).select("line", "status", *fields)


def split_fingerprint_lines(lines: DataFrame) -> DataFrame:
    """Add each line's first three fields as raw strings. All three are null if the line is ``malformed``."""
    line = col("line")
    split_df = with_columns_once(
        lines, {"fields": split(line, "\t", 4), "broken": has_line_break(line)}
    )
    is_malformed = col("broken") | (size("fields") < len(ARTICLE_KEY))
    fields = {
        name: when(~is_malformed, get("fields", index))
        for index, name in enumerate(ARTICLE_KEY)
    }
    return split_df.withColumns({**fields, "malformed": is_malformed}).drop(
        "fields", "broken"
    )


def parse_fingerprint_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and, if it is ``ok``, typed article columns."""
    validated = with_status(split_fingerprint_lines(lines))
    typed_columns = [
        col("account_id"),
        parse_hash(col("simhash")),
        parse_day(col("dt")),
    ]
    return validated.select(
        "partition_dt",
        "line",
        expr("if(malformed, 'malformed', status) AS status"),
        *(
            when(is_ok(), value).alias(name)
            for name, value in zip(ARTICLE_KEY, typed_columns, strict=True)
        ),
    )
