import random
from collections import Counter

import pytest

from nearkin.llm.mixing import cycling_weights, mix_sources, named_weights, plan_mix
from tests.helpers import collect_row_counts, get_final_plan, create_df
from tests.llm import brute

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"


@pytest.mark.parametrize(("budget", "max_epochs"), [(1.5, 2), (0.3, 1), (5, 2)])
def test_targets_match_iterative_redistribution(spark, budget, max_epochs):
    sizes = {
        "": 10,
        "B": 0,
        "a": 9000,
        "b": 40,
        "c": 40,
        "d": 700,
        "é": 350,
        "\uffff": 100,
        "😀": 3,
        None: 2500,
    }
    rows = [
        (source, doc_size)
        for source, size in sizes.items()
        for doc_size in (size // 2, size - size // 2, None)
    ]
    plan_df = plan_mix(
        create_df(spark, rows, "source string, size long"),
        cycling_weights([5, 2, 1]),
        budget,
        max_epochs,
    )
    weights = {source: [5, 2, 1][i % 3] for i, source in enumerate(sizes)}
    plan_by_source = {row.source: row for row in plan_df.collect()}
    for source, target in brute.mix_targets(sizes, weights, budget, max_epochs).items():
        assert (plan_by_source[source].source_size, plan_by_source[source].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert plan_by_source[source].rate <= max_epochs


def test_sampling_meets_source_targets_and_is_deterministic(spark):
    rng = random.Random(1)
    sources = ["web"] * 6 + ["books", "books", None, "spam"]
    rows = [
        (doc_id, rng.choice(sources), "word " * rng.randint(0, 20))
        for doc_id in range(20_000)
    ]
    df = create_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    weights = {"web": 2, "books": 3, None: 4, "spam": 0}
    mixed_df = mix_sources(df, named_weights(weights), budget=0.9, max_epochs=3)
    assert "Python" not in get_final_plan(mixed_df)

    sizes = Counter()
    sampled_sizes = Counter()
    copy_counts = Counter()
    rates = {"spam": 0}
    for _, source, text in rows:
        sizes[source] += len(text.split())
    for row in mixed_df.collect():
        sampled_sizes[row.source] += len(row.text.split())
        copy_counts[row.doc_id] += 1
        rates[row.source] = row.rate
    for source, target in brute.mix_targets(sizes, weights, 0.9, 3).items():
        assert sampled_sizes[source] == pytest.approx(target, rel=0.04)
    assert all(
        abs(copy_counts[doc_id] - rates[source]) < 1 for doc_id, source, _ in rows
    )

    def collect_sample(docs_df, seed):
        return collect_row_counts(
            mix_sources(docs_df, named_weights(weights), 0.9, 3, seed).select(
                "doc_id", "copy"
            )
        )

    assert (
        collect_sample(df.repartition(5), 0)
        == collect_row_counts(mixed_df.select("doc_id", "copy"))
        != collect_sample(df, 1)
    )


def test_handles_edge_case_inputs(spark):
    rows = [
        (None, "a", "x y", "old"),
        (1, "a", None, "old"),
        (1, "a", None, "old"),
        (2, "wordless", "", "old"),
    ]
    df = create_df(
        spark,
        [*rows, (3, "a", "x " * 200_000, "old")],
        f"{SOURCE_DOCUMENT_SCHEMA}, rate string",
    )
    mixed_df = mix_sources(df, cycling_weights([1]), budget=2)
    assert collect_row_counts(mixed_df.select("doc_id", "rate")) == {
        (None, 2.0): 2,
        (1, 2.0): 4,
        (3, 2.0): 2,
    }
    assert mix_sources(df.limit(0), cycling_weights([1])).count() == 0
    assert mix_sources(df, named_weights({})).count() == 0
