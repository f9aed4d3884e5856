"""Test that each query with a DuckDB reference statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from nearkin.queries import (
    accounts_sql,
    articles_sql,
    files_sql,
    models_sql,
    names_sql,
    streams_sql,
    updates_sql,
)
from nearkin.queries.index import QUERIES
from nearkin.sources.catalog import SCHEMAS
from tests.samples import generate_edge_case_tables, write_tables

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (
        accounts_sql,
        articles_sql,
        files_sql,
        models_sql,
        names_sql,
        streams_sql,
        updates_sql,
    )
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def tables(request, tmp_path_factory):
    if request.param == "generated":
        return request.getfixturevalue("data_dir")
    return write_tables(
        tmp_path_factory.mktemp(request.param),
        generate_edge_case_tables() if request.param == "awkward" else {},
    )


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    test_items = (
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in test_items]

    def run_query(name):
        return QUERIES[name](spark, tables).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def database(tables):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{tables}/{table}.parquet").create_view(table)
        yield connection


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(name, results, database):
    actual, expected = (
        results[name].result(),
        database.sql(SQL_STATEMENTS[name]).to_arrow_table(),
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            assert actual_col.drop_null().to_pylist() == pytest.approx(
                expected_col.drop_null().to_pylist(), rel=1e-9
            ), field.name
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def test_members_and_articles_without_candidates_have_zero_counts(spark, tmp_path):
    rows_by_table = {
        "accounts": [("a", "lonely name")],
        "fingerprints": [("a", "7", "20240302", None)],
    }
    input_dir = write_tables(tmp_path, rows_by_table)
    assert QUERIES["name_candidates"](spark, input_dir).collect() == [
        ("lon", "a", "lonelyname", 0)
    ]
    assert QUERIES["band_candidates"](spark, input_dir).drop("dt").collect() == [
        ("a", 7, 0, 0)
    ]
