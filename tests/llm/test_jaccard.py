import random

import pytest

from nearkin.llm import jaccard
from nearkin.llm.id_flags import with_flags
from nearkin.llm.jaccard import (
    JaccardRules,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_prefix_postings,
)
from nearkin.llm.shingles import with_sketched_shingles
from tests.helpers import assert_rows, get_final_plan, create_df
from tests.llm import brute
from tests.llm.samples import (
    collect_by_id,
    generate_corpus,
    documents,
    mutate_text,
    create_documents_from_texts,
    generate_text,
)


def check_jaccard_groups(spark, rows, rules):
    actual = collect_by_id(
        find_near_duplicate_groups(documents(spark, rows), rules),
        "n_shingles",
        "component_id",
    )
    assert actual == brute.jaccard_groups(rows, rules.shingle_words, rules.percent)
    return actual


def words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    "rules", [JaccardRules(4, 85), JaccardRules(5, 80, max_matches=2, crowd_size=1)]
)
def test_groups_match_brute_force(spark, rules):
    groups = check_jaccard_groups(spark, generate_corpus(n_originals=60), rules)
    assert sum(doc_id != component for doc_id, (_, component) in groups.items()) > 20


@pytest.mark.parametrize(
    "rules", [JaccardRules(1, 70, crowd_size=3), JaccardRules(1, 65, crowd_size=1000)]
)
def test_groups_small_overlapping_shingle_sets(spark, configure, rules):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(rules.percent)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuv", rng.randint(1, 12)))
        for _ in range(300)
    ]
    groups = check_jaccard_groups(spark, list(enumerate(texts)), rules)
    assert 100 < len({component for _, component in groups.values()}) < 290


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    at_threshold = [words(0, 17), words(0, 20)]
    below_threshold = [words(100, 184), words(100, 199)]
    chain = [words(1000 + 8 * step, 1100 + 8 * step) for step in range(30)]
    groups = check_jaccard_groups(
        spark,
        list(enumerate(at_threshold + below_threshold + chain)),
        JaccardRules(1, 85),
    )
    assert [groups[doc_id][1] for doc_id in (1, 3, 33)] == [0, 3, 4]


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    base_text = generate_text(rng, 130)
    texts = [
        base_text,
        *(mutate_text(rng, base_text, rng.randint(1, 4)) for _ in range(400)),
    ]
    check_jaccard_groups(spark, list(enumerate(texts)), JaccardRules(4, 85))
    assert sum(pair_counts) < 10 * len(texts)


def test_candidate_matches_for_templated_texts_do_not_exceed_pair_count(
    spark, monkeypatch
):
    rng = random.Random(4)
    match_counts = []
    original_find_matches = jaccard._meetings

    def find_matches_spy(*args):
        matches_df = original_find_matches(*args)
        match_counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(jaccard, "_meetings", find_matches_spy)
    texts = [
        " ".join(f"w{n}" + ("" if n % 6 else rng.choice("abc")) for n in range(3, 123))
        for _ in range(1000)
    ]
    check_jaccard_groups(spark, list(enumerate(texts)), JaccardRules(4, 85))
    assert sum(match_counts) <= 1000 * 999 // 2


def test_prefix_extends_over_rare_shingles_only(spark):
    rare_texts = [words(0, 100), words(1, 101)]
    boilerplate_texts = [
        f"{words(1000, 1079)} own{n // 2} {words(2000 + 20 * n, 2020 + 20 * n)}"
        for n in range(40)
    ]
    shingles_df = with_sketched_shingles(
        create_documents_from_texts(spark, rare_texts + boilerplate_texts), 1
    )
    matches_df = (
        build_prefix_postings(shingles_df, JaccardRules(1, 80))
        .join(shingles_df, "digest")
        .select("doc_id", "matches")
        .distinct()
    )
    assert collect_by_id(matches_df, "matches") == {
        0: 6,
        1: 6,
        **dict.fromkeys(range(2, 42), 1),
    }


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text, other_text = words(0, 50), words(100, 150)
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (None, "alone"),
        (7, other_text),
        (8, None),
        (8, ""),
    ]
    df = create_df(
        spark,
        [(*row, 0, "x") for row in rows],
        "doc_id long, text string, size int, leads string",
    )
    expected = [
        (5, 46, 5),
        (5, 46, 5),
        (9, 47, 5),
        (None, 46, 5),
        (None, 1, None),
        (7, 46, 7),
        (8, 0, 8),
        (8, 0, 8),
    ]
    assert_rows(find_near_duplicate_groups(df), expected)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows(
        deduplicated_df,
        [
            (*row, 0, "x")
            for row in [(5, text), (None, "alone"), (7, other_text), (8, None), (8, "")]
        ],
    )


def test_drops_only_duplicates_when_ids_are_shared_or_null(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    a, b, c, d, e, f = (words(100 * i, 100 * i + 50) for i in range(6))
    originals = [(1, a), (1, b), (2, c), (None, d), (None, e)]
    duplicates = [(2, a + " more"), (3, b), (None, c + " more"), (None, d), (1, a)]
    tied_rows = [(None, f), (None, f + " more"), (None, f.upper())]
    actual = [
        tuple(row)
        for row in drop_near_duplicates(
            documents(spark, originals + duplicates + tied_rows)
        ).collect()
    ]
    assert len(actual) == len(originals) + 1 and set(actual) - set(tied_rows) == set(
        originals
    ) != set(actual)


def test_deduplication_does_not_shuffle_text(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (doc_id, words(doc_id % 3 * 100, doc_id % 3 * 100 + 50))
        for doc_id in range(-70, 70)
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string")
    )
    assert_rows(deduplicated_df, rows[:3])
    assert "Exchange hashpartitioning" not in get_final_plan(deduplicated_df)


@pytest.mark.parametrize("broadcast_blocks", [0, 100])
def test_flags_apply_only_to_matching_ids(spark, configure, broadcast_blocks):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**40, 2**63 - 1]
    flags = [(doc_id, i % 2 == 0, i % 3 == 0) for i, doc_id in enumerate(ids)]
    flags_df = create_df(
        spark, [*flags, (0, None, False)], "doc_id long, even boolean, third boolean"
    )
    ids_df = create_df(
        spark, [(doc_id,) for doc_id in [*ids, *ids, 2, 1000]], "doc_id long"
    )
    expected = [*flags, *flags, (2, False, False), (1000, False, False)]
    assert_rows(with_flags(ids_df, flags_df, "doc_id", broadcast_blocks), expected)


def test_flags_support_string_ids(spark):
    flags = [("a", True), ("b", False), ("07", True), ("7", False), (None, True)]
    flags_df = create_df(spark, flags, "doc_id string, marked boolean")
    assert_rows(with_flags(flags_df.select("doc_id"), flags_df, "doc_id"), flags)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
