import random

from nearkin.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    find_candidate_blocks,
    find_secrets,
    build_trigram_index,
)
from nearkin.llm.trigram_queries import build_trigram_query
from nearkin.plans.scratch import materialize
from tests.helpers import get_final_plan
from tests.llm import brute
from tests.llm.samples import (
    collect_by_id,
    generate_corpus,
    documents,
    create_documents_from_texts,
)

# All credentials in this file are synthetic test data.
TEXT_FRAGMENTS = [
    "password",
    "PassWd",
    "secret",
    "TOKEN",
    "api_key",
    "apikey",
    "=",
    " = ",
    ":",
    '"',
    "'",
    " ",
    "\n",
    "😀",
    "é",
]
TEXT_FRAGMENTS += [
    "AKIA",
    "akia",
    "EXAMPLE00000",
    "EXAMPLE0000",
    "0123456789abcdef",
    "0123456789abcde",
    "letmein",
    "letmein1",
]


def test_spans_match_brute_force(spark):
    rng = random.Random(7)
    rows = generate_corpus() + [
        (9000 + n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 60))))
        for n in range(400)
    ]
    rows += [
        (-999, "token=token = abcdefghij"),
        (-998, "toKen=abcdefghij ſecret=abcdefghij"),
    ]
    rows += [(2**62, f"{'f' * 32} " * 5000)]
    result_df = find_secrets(documents(spark, rows), BASE_RULES)
    expected = {doc_id: brute.secret_spans(text) for doc_id, text in rows}
    assert collect_by_id(result_df, "secrets") == expected
    assert {kind for spans in expected.values() for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert "Python" not in get_final_plan(result_df)


def test_detects_additional_secret_formats(spark):
    texts = [
        "-----BEGIN TEST PRIVATE KEY-----",
        "ghp_" + "X" * 36,
        "xoxb-made-up-token",
        "eyJh.eyJi.c",
        "db://me:pw@h",
    ]
    actual = collect_by_id(
        find_secrets(create_documents_from_texts(spark, texts)), "secrets.kind"
    )
    assert actual == {
        0: ["private_key"],
        1: ["forge_token"],
        2: ["chat_token"],
        3: ["web_token"],
        4: ["url_password"],
    }


def test_postings_are_intersected_per_document(spark):
    df = documents(
        spark,
        [
            (0, "AKIA"),
            (1, "aki"),
            (2, "kia"),
            (3, "kia, aki"),
            (63, "xAkiax"),
            (64, "ak"),
        ],
    )
    index_df = materialize(build_trigram_index(df))
    assert find_candidate_blocks(index_df, [build_trigram_query("AKIA")]).collect() == [
        (0, [1 + 8 - 2**63])
    ]


def test_verifies_only_candidates_unless_rule_has_no_trigrams(spark):
    rules = [SecretRule("indexed", "key-[0-9]+"), SecretRule("scanned", "[0-9]{4}")]
    df = create_documents_from_texts(spark, ["key-1234", "key-5678"])
    result_df = find_secrets(
        df, rules, index=build_trigram_index(df.filter("doc_id = 0"))
    )
    assert collect_by_id(result_df, "secrets.kind") == {
        0: ["indexed", "scanned"],
        1: ["scanned"],
    }
    assert collect_by_id(find_secrets(df, rules[1:]), "secrets.start") == {
        0: [4],
        1: [4],
    }
