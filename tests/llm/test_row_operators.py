"""Test the behaviour shared by all row-wise text operators."""

import random

import pytest
from pyspark.sql.functions import lit

from nearkin.llm.decontamination import find_contamination
from nearkin.llm.personal_data import find_personal_data, fit_tagger
from nearkin.llm.repetition import judge_repetition
from nearkin.llm.secret_scan import find_secrets
from nearkin.llm.toxicity import fit_toxicity, score_toxicity
from tests.helpers import get_final_plan, create_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    create_documents_from_texts,
    generate_text,
)

# The email address and password are synthetic test data.
TRIGGER_TEXT = "write to a@b.example with password=abcdefghij, one two three"


def decontamination(spark):
    benchmark_df = create_df(spark, [(1, "one two")], "item_id long, text string")
    return lambda df: find_contamination(df, benchmark_df)


def personal_data(spark):
    rows = [("to a@b", [{"kind": "email", "start": 3, "end": 6}])]
    tagger = fit_tagger(
        create_df(
            spark,
            rows,
            "text string, spans array<struct<kind string, start int, end int>>",
        )
    )
    return lambda df: find_personal_data(df, tagger)


def toxicity(spark):
    model = fit_toxicity(
        create_documents_from_texts(spark, ["one", "two two"]),
        create_df(spark, [(0, 0), (1, 1)], "doc_id long, toxic int"),
    )
    return lambda df: score_toxicity(df, model)


def repetition(spark):
    return judge_repetition


def secrets(spark):
    return find_secrets


@pytest.fixture(
    scope="module",
    params=[decontamination, personal_data, toxicity, repetition, secrets],
)
def operator(request, spark):
    return request.param(spark)


def test_output_depends_only_on_text_column(spark, operator):
    texts = [
        *EDGE_CASE_TEXTS,
        TRIGGER_TEXT,
        generate_text(random.Random(0), 250_000) + TRIGGER_TEXT,
    ]
    baseline_df = operator(create_documents_from_texts(spark, texts))
    added_columns = [
        name for name in baseline_df.columns if name not in ("doc_id", "text")
    ]
    expected = {
        row[0]: row[1:] for row in baseline_df.select("text", *added_columns).collect()
    }
    assert expected[None] == expected[""]

    rows = [(doc_id, text) for text in texts for doc_id in (None, 7, 7)]
    extra_columns = {name.upper(): lit("clash") for name in added_columns} | {
        "start": lit(1),
        "a.b": lit(2),
        "block": lit(3),
    }
    result_df = operator(documents(spark, rows).withColumns(extra_columns))
    actual = result_df.select(
        "text", "start", "`a.b`", "block", *added_columns
    ).collect()
    assert len(actual) == len(rows) and len(result_df.columns) == len(added_columns) + 5
    assert all(row[1:] == (1, 2, 3, *expected[row.text]) for row in actual)


def test_handles_empty_input_and_null_or_empty_texts(spark, operator):
    assert len(operator(documents(spark, [])).collect()) == 0
    assert len(operator(create_documents_from_texts(spark, [None, ""])).collect()) == 2


def test_filter_on_output_does_not_evaluate_udf_twice(spark):
    plan = get_final_plan(
        judge_repetition(create_documents_from_texts(spark, [TRIGGER_TEXT])).filter(
            "kept"
        )
    )
    assert plan.count("ArrowEvalPython") == 1
