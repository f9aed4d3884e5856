"""Test the packed-bucket search used for large name lists. All accounts are synthetic."""

import pytest

from nearkin.operators.names import matching
from nearkin.plans import buckets
from tests.helpers import collect_row_counts, create_df
from tests.test_similarity_joins import generate_skewed_names


def test_packing_does_not_change_similar_name_pairs(spark, monkeypatch):
    names = [
        *generate_skewed_names(2),
        "123456",
        "123457",
        "12345a",
        "1234",
        "thedaily",
        "thedaily",
    ]
    names_df = create_df(
        spark,
        [(f"u{i}", name) for i, name in enumerate(names)],
        "account_id string, name string",
    )
    expected = collect_row_counts(matching.all_similar_names(names_df))
    monkeypatch.setattr(matching, "PACKING_NAMES", 0)
    monkeypatch.setattr(
        buckets,
        "_meet",
        lambda sides: pytest.fail("the buckets were joined row by row"),
    )
    assert collect_row_counts(matching.all_similar_names(names_df)) == expected != {}
