"""Test helpers for building DataFrames and inspecting results."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearkin.operators.articles.fingerprints import ARTICLE_SCHEMA
from nearkin.sources.catalog import SCHEMAS


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_article_df(spark, articles):
    return create_df(spark, articles, ARTICLE_SCHEMA)


def collect_row_counts(df):
    """Collect the rows of a DataFrame into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    actual_counts = collect_row_counts(df)
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"


def list_data_files(directory):
    """List the files under a directory recursively, excluding marker and checksum files."""
    return sorted(
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and not path.name.startswith(("_", "."))
    )


def read_text_lines(directory):
    """Return the sorted lines of all text files under a directory."""
    return sorted(
        line
        for path in list_data_files(directory)
        for line in path.read_bytes().decode().split("\n")[:-1]
    )


def write_text(path, lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
