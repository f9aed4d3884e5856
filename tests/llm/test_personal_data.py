import random

import pytest

from nearkin.llm import queries
from nearkin.llm.personal_data import find_personal_data, fit_tagger, evaluate_tagger
from tests.helpers import assert_rows, create_df
from tests.llm import brute
from tests.llm.samples import (
    collect_by_id,
    generate_corpus,
    documents,
    create_documents_from_texts,
    generate_text,
)

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"
# All numbers and addresses in this file are synthetic test data.
PII_FORMATS = {
    "(999) 555-9999": "phone",
    "999-99-9999": "national_id",
    "9999 9999 9999 9999": "card",
}
NON_PII_FORMATS = ["9", "99", "9999", "9999-99-99", "99.99", "(999)", "99:99"]


def generate_labelled_line(rng):
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        template = rng.choice([*PII_FORMATS, *NON_PII_FORMATS])
        text += generate_text(rng, rng.randint(1, 4))
        if template in PII_FORMATS:
            spans.append(
                {
                    "kind": PII_FORMATS[template],
                    "start": len(text),
                    "end": len(text) + len(template),
                }
            )
        text += "".join(
            rng.choice("0123456789") if char == "9" else char for char in template
        )
        text += rng.choice([" ", ". "])
    return text, spans


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    invalid_rows = [
        (None, []),
        ("text", None),
        ("text", [None, {"kind": None, "start": 0, "end": 4}]),
        ("", []),
    ]
    return fit_tagger(
        create_df(
            spark,
            [generate_labelled_line(rng) for _ in range(300)] + invalid_rows,
            LABELLED_SCHEMA,
        )
    )


def test_predicted_spans_match_held_out_labels(spark, tagger):
    rng = random.Random(1)
    lines = [generate_labelled_line(rng) for _ in range(300)]
    spans_by_id = collect_by_id(
        find_personal_data(
            create_documents_from_texts(spark, [text for text, _ in lines]), tagger
        ),
        "personal_data",
    )
    predicted = {
        (doc_id, *span[:3]) for doc_id, spans in spans_by_id.items() for span in spans
    }
    expected = {
        (doc_id, *span.values())
        for doc_id, (_, spans) in enumerate(lines)
        for span in spans
    }
    assert len(predicted & expected) >= 0.98 * len(predicted | expected)


def test_preserves_pattern_matches_and_finds_no_pii_in_clean_texts(spark, tagger):
    rng = random.Random(2)
    fragments = ["é字 ", "a.b@c.example", "@", "_x", "192.0.2.1", ".256", " 7", ", "]
    fragments += ["4111 1111 1111 1111", "+1 (202) 555-0100"]
    pii_rows = [(9000 + n, "".join(rng.choices(fragments, k=8))) for n in range(200)]
    spans_by_id = collect_by_id(
        find_personal_data(documents(spark, generate_corpus() + pii_rows), tagger),
        "personal_data",
    )
    for doc_id, text in pii_rows:
        assert [
            span[:3] for span in spans_by_id[doc_id] if span.by_pattern
        ] == brute.pii_spans(text)
        assert len({span[:3] for span in spans_by_id[doc_id]}) == len(
            spans_by_id[doc_id]
        )
    assert not any(spans_by_id[doc_id] for doc_id, _ in generate_corpus())


def test_untrained_tagger_returns_only_pattern_matches(spark):
    untrained_tagger = fit_tagger(create_df(spark, [], LABELLED_SCHEMA))
    result_df = find_personal_data(
        create_documents_from_texts(spark, ["a@b.example 123-45-6789", None]),
        untrained_tagger,
    )
    assert collect_by_id(result_df, "personal_data") == {
        0: [("email", 0, 11, True)],
        1: [],
    }


@pytest.mark.parametrize("separator", ["\n", " "])
def test_training_on_single_long_document_preserves_accuracy(spark, separator):
    rng, text, spans = random.Random(0), "", []
    for line, line_spans in (generate_labelled_line(rng) for _ in range(300)):
        spans += [
            span | {"start": span["start"] + len(text), "end": span["end"] + len(text)}
            for span in line_spans
        ]
        text += line.replace("\n", " ") + separator
    tagger = fit_tagger(create_df(spark, [(text + "x" * 3000, spans)], LABELLED_SCHEMA))
    held_out_rows = [
        (line.replace("\n", " "), line_spans)
        for line, line_spans in (generate_labelled_line(rng) for _ in range(300))
    ]
    metrics = evaluate_tagger(
        create_df(spark, held_out_rows, LABELLED_SCHEMA), tagger
    ).collect()
    assert {
        row.kind for row in metrics if min(row.precision, row.recall) >= 0.95
    } == set(PII_FORMATS.values())


def test_luhn_checksum_distinguishes_cards_from_similar_numbers(spark):
    rng, lines = random.Random(3), []
    for _ in range(1500):
        number = f"{rng.randrange(10**15):015}"
        spans = [{"kind": "card", "start": 4, "end": 21}] * brute.is_luhn_valid(number)
        lines.append((f"see {number[:4]} {number[4:10]} {number[10:]} here", spans))
    metrics_df = evaluate_tagger(
        create_df(spark, lines[1000:], LABELLED_SCHEMA),
        fit_tagger(create_df(spark, lines[:1000], LABELLED_SCHEMA)),
    )
    n_cards = sum(len(spans) for _, spans in lines[1000:])
    assert_rows(metrics_df, [("card", n_cards, n_cards, n_cards, 1.0, 1.0)])


def test_evaluation_counts_false_negatives_and_positives_excluding_pattern_matches(
    spark, tagger
):
    def make_labelled_row(text, kind):
        return text, [{"kind": kind, "start": 0, "end": len(text)}]

    rows = [
        make_labelled_row("123-45-6789", "national_id"),
        ("123-45-6780", []),
        make_labelled_row("a@b.example", "email"),
    ]
    rows += [make_labelled_row("Kalo Miren", "name"), (None, []), ("123-45-6789", None)]
    expected = [("national_id", 1, 2, 1, 0.5, 1.0), ("name", 1, 0, 0, None, 0.0)]
    assert_rows(
        evaluate_tagger(create_df(spark, rows, LABELLED_SCHEMA), tagger), expected
    )


def test_report_trains_on_span_labels_and_counts_only_pattern_matches(spark, tmp_path):
    rng = random.Random(0)
    create_df(
        spark, [generate_labelled_line(rng) for _ in range(300)], LABELLED_SCHEMA
    ).write.parquet(f"{tmp_path}/span_labels.parquet")
    create_documents_from_texts(
        spark, ["ön a@b.example or (202) 555-0100 now", None]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(
        queries.personal_data(spark, str(tmp_path)), "n_email", "n_phone", "spans"
    )
    assert actual == {0: (1, 0, "email:3:14,phone:18:32"), 1: (0, 0, "")}
