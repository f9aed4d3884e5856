import math
import random
from collections import Counter
from statistics import fmean

import pytest

from nearkin.llm.term_weights import MIN_EVIDENCE, MIN_WEIGHT, PADDING_WORDS, STEM_BYTES
from nearkin.llm.toxicity import (
    MIN_SIMILARITY,
    ToxicitySettings,
    fit_toxicity,
    sample_labelled_texts,
    score_toxicity,
)
from tests.helpers import create_df
from tests.llm import brute
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    create_documents_from_texts,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms.
INSULTS = ["grumbler", "Grumblers", "snarf", "blotto", "wazzock", "nitwit"]


@pytest.fixture(scope="module")
def labelled():
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        toxic = int(rng.random() < 0.2)
        insults = rng.choices(INSULTS, k=rng.randint(2, 5)) if toxic else []
        rows.append(
            (
                doc_id,
                generate_text(rng, rng.randint(20, 150)) + " ".join(insults),
                toxic,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark, labelled):
    labels = [(doc_id, toxic) for doc_id, _, toxic in labelled[:600]] * 2 + [
        (None, 1),
        (3, None),
        (10**6, 1),
    ]
    return fit_toxicity(
        documents(spark, [row[:2] for row in labelled]),
        create_df(spark, labels, LABEL_SCHEMA),
    )


def reference_counts(text):
    words = [
        word.encode()
        for word in brute.PLAIN_WORD_PATTERN.findall(brute.ascii_lower(text))
    ]
    stems = [
        word[:size] + b"*" for word in words for size in STEM_BYTES if len(word) >= size
    ]
    return Counter(words + stems) + Counter({"all": len(words)})


def test_term_weights_match_reference(labelled, model):
    by_class = [
        [reference_counts(text) for _, text, toxic in labelled[:600] if toxic == label]
        for label in (0, 1)
    ]
    n_words = [sum(counts["all"] for counts in docs) for docs in by_class]

    def reference_weight(term):
        term_totals = [sum(counts[term] for counts in docs) for docs in by_class]
        clean_tf, toxic_tf = (
            fmean(counts[term] / (counts["all"] + PADDING_WORDS) for counts in docs)
            for docs in by_class
        )
        rate = sum(term_totals) / sum(n_words)
        g_stat = sum(
            2 * n * math.log(n / (rate * size))
            for n, size in zip(term_totals, n_words, strict=True)
            if n
        )
        score = (min(toxic_tf / clean_tf / 16, 1) if clean_tf else 1) * min(
            g_stat / MIN_EVIDENCE, 1
        )
        return max(
            score**2 * (sum(term in counts for counts in by_class[1]) > 1), MIN_WEIGHT
        )

    expected = {
        term: reference_weight(term)
        for term in set().union(*by_class[0], *by_class[1]) - {"all"}
    }
    assert dict(
        zip(model.forms.to_pylist(), model.weights[:-1], strict=True)
    ) == pytest.approx(expected)


def test_scores_equal_calibrated_weighted_neighbour_votes(spark, labelled, model):
    scored_df = score_toxicity(
        documents(spark, [(-1, None), *(row[:2] for row in labelled[550:700])]), model
    )
    for score, evidence in collect_by_id(scored_df, "score", "evidence").values():
        votes = [
            ((1 + MIN_SIMILARITY - entry.cosine) ** -2, labelled[entry.doc_id][2])
            for entry in evidence
        ]
        votes.append((1, model.prior))
        weighted_vote = sum(weight * label for weight, label in votes) / sum(
            weight for weight, _ in votes
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-model.slope * weighted_vote - model.bias))
        )


def test_held_out_scores_are_accurate_and_calibrated(spark, labelled, model):
    scores = collect_by_id(
        score_toxicity(documents(spark, [row[:2] for row in labelled[600:]]), model),
        "score",
    )
    assert (
        sum((scores[doc_id] >= 0.5) != toxic for doc_id, _, toxic in labelled[600:])
        <= 3
    )
    assert sum(scores.values()) == pytest.approx(
        sum(toxic for _, _, toxic in labelled[600:]), rel=0.1
    )


def test_evidence_matches_brute_force_cosine_nearest_neighbours(spark, labelled, model):
    weights = dict(zip([*model.forms.to_pylist(), "all"], model.weights, strict=True))

    counts = [
        {term: n for term, n in reference_counts(text).items() if term in weights}
        for _, text, _ in labelled
    ]
    doc_freqs = Counter(term for doc_counts in counts for term in doc_counts)

    def tfidf(term_counts):
        raw = {
            term: (1 + math.log(n)) * (1 + math.log(901 / (1 + doc_freqs[term])))
            for term, n in term_counts
        }
        raw = {term: value * weights[term] for term, value in raw.items()}
        norm = math.hypot(*sorted(raw.values()))
        return {term: value / norm for term, value in raw.items()}

    examples = [
        dict(items)
        for items in {
            frozenset(tfidf(doc_counts.items()).items()) for doc_counts in counts[:600]
        }
    ]
    evidence = collect_by_id(
        score_toxicity(documents(spark, [row[:2] for row in labelled[600:660]]), model),
        "evidence",
    )
    for doc_id, neighbours in evidence.items():
        query = tfidf(counts[doc_id].items())

        def cosine(example, query=query):
            return sum(value * example.get(term, 0) for term, value in query.items())

        assert [entry.cosine for entry in neighbours] == pytest.approx(
            sorted(map(cosine, examples), reverse=True)[:15]
        )
        assert all(
            entry.cosine == pytest.approx(cosine(tfidf(counts[entry.doc_id].items())))
            for entry in neighbours
        )


def test_edge_case_scores_are_low_and_depend_only_on_text(spark, model):
    scores = collect_by_id(
        score_toxicity(create_documents_from_texts(spark, EDGE_CASE_TEXTS * 2), model),
        "score",
    )
    assert all(
        0 <= scores[i] == scores[i + len(EDGE_CASE_TEXTS)] < 0.5
        for i in range(len(EDGE_CASE_TEXTS))
    )


def test_max_examples_limits_model_size_and_preserves_prior(spark, labelled):
    documents_df = documents(spark, [row[:2] for row in labelled])
    labels_df = create_df(spark, [row[::2] for row in labelled], LABEL_SCHEMA)
    sampled_model = fit_toxicity(
        documents_df, labels_df, ToxicitySettings(max_examples=100)
    )
    assert len(sampled_model.doc_ids) <= 100
    assert sampled_model.prior == pytest.approx(sum(row[2] for row in labelled) / 900)


def create_training_dfs(spark, rows):
    return documents(spark, [row[:2] for row in rows]), create_df(
        spark, [row[::2] for row in rows], LABEL_SCHEMA
    )


def fit_model(spark, rows):
    return fit_toxicity(*create_training_dfs(spark, rows))


def test_byte_budget_keeps_full_texts_and_is_not_exhausted_by_long_near_duplicates(
    spark, labelled
):
    rng = random.Random(3)
    long_text = generate_text(rng, 1500)
    rows = labelled + [(900 + i, f"{long_text} copy{i}", 1) for i in range(90)]
    rows.append((990, generate_text(rng, 30_000), 1))
    sample = sample_labelled_texts(
        *create_training_dfs(spark, rows), ToxicitySettings(max_bytes=200_000)
    ).collect()
    assert all((row.doc_id, row.text, row.toxic) == rows[row.doc_id] for row in sample)
    for label in (0, 1):
        class_rows = [row for row in sample if row.toxic == label]
        assert 85_000 < sum(len(row.text.encode()) for row in class_rows) <= 100_000
        weighted_count = sum(
            row.length_weight for row in class_rows if row.doc_id < 900
        )
        assert weighted_count == pytest.approx(
            sum(row[2] == label for row in labelled), rel=0.15
        )
    assert (
        sum(row.toxic for row in sample if row.doc_id < 900)
        > sum(row[2] for row in labelled) / 3
    )


def test_learns_all_terms_in_large_toxic_vocabulary(spark):
    # Synthetic toxic terms: 50 groups of 50 words each.
    rng = random.Random(1)
    word_groups = [[f"x{50 * n + m:03x}" for m in range(50)] for n in range(50)]
    texts = [
        (" ".join(rng.sample(group, 20)), 1) for group in word_groups for _ in range(60)
    ]
    texts += [(generate_text(rng, 200), 0) for _ in range(1500)]
    model = fit_model(spark, [(doc_id, *row) for doc_id, row in enumerate(texts)])
    held_out_df = create_documents_from_texts(
        spark, [" ".join(rng.sample(group, 20)) for group in word_groups]
    )
    results = collect_by_id(score_toxicity(held_out_df, model), "score", "evidence")
    assert all(
        score >= 0.5 and evidence[0].doc_id // 60 == group_id
        for group_id, (score, evidence) in results.items()
    )
    assert {word.encode() for group in word_groups for word in group} <= set(
        model.markers.to_pylist()
    )


def test_near_duplicate_training_examples_are_deduplicated(spark, labelled, model):
    rng = random.Random(2)
    originals = [
        generate_text(rng, 1500) + "snarf snarf",
        generate_text(rng, 900) + "snarf",
        generate_text(rng, 20),
    ]
    near_duplicates = [
        f"{mutate_text(rng, text, 1)} copy{i}" for text in originals for i in range(400)
    ]
    retrained_model = fit_model(
        spark,
        labelled[:600]
        + [(1000 + i, text, 1) for i, text in enumerate(near_duplicates)],
    )
    held_out_df = documents(
        spark, [(-1, originals[0]), *(row[:2] for row in labelled[600:])]
    )
    results = collect_by_id(
        score_toxicity(held_out_df, retrained_model), "score", "evidence"
    )
    assert (
        sum((results[doc_id][0] >= 0.5) != toxic for doc_id, _, toxic in labelled[600:])
        <= 3
    )
    assert set(retrained_model.markers.to_pylist()) == set(model.markers.to_pylist())
    assert [1000 <= entry.doc_id < 1400 for entry in results[-1][1]] == [True] + [
        False
    ] * 14


def test_non_marker_words_distinguish_examples(spark, labelled, model):
    clean_rows = [row[:2] for row in labelled[:100] if not row[2]]
    evidence = collect_by_id(
        score_toxicity(documents(spark, clean_rows), model), "evidence"
    )
    assert all(
        top_k[0].doc_id == doc_id and top_k[0].cosine > top_k[1].cosine
        for doc_id, top_k in evidence.items()
    )


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([(0, 0)], False), ([(0, 1), (1, 1)], True)]
)
def test_handles_empty_or_single_class_labels(spark, labels, toxic):
    df = create_documents_from_texts(spark, ["some words", None, "others"])
    scores = collect_by_id(
        score_toxicity(df, fit_toxicity(df, create_df(spark, labels, LABEL_SCHEMA))),
        "score",
    )
    assert [score >= 0.5 for score in scores.values()] == [toxic] * 3
