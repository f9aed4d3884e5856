import math
import random
from collections import Counter

import pytest

from nearkin.llm.queries import URL_RULES, read_table, url_verdicts
from nearkin.llm.url_filter import (
    UrlRule,
    filter_urls,
    fit_url_model,
    evaluate_on_unseen_hosts,
)
from tests.helpers import assert_rows, create_df
from tests.llm import brute

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_url(rng):
    name = "".join(rng.choices("bdfgklmnrstaeiou", k=7))
    kind = rng.choice(["plain", "plain", "host", "path"])
    host = rng.choice(
        [f"{name}-casino", f"freebets{name}"]
        if kind == "host"
        else [name, f"{name}-library"]
    )
    path_segment = (
        "popunder" if kind == "path" else rng.choice(["news", "wiki", "blog"])
    )
    return (
        f"https://{host}.example/{path_segment}/{rng.randrange(10**4)}",
        kind != "plain",
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [generate_labelled_url(rng) for _ in range(300)] + [
        (None, True),
        ("x", None),
    ]
    return fit_url_model(create_df(spark, rows, LABELLED_SCHEMA))


def test_classifies_unseen_hosts_by_host_and_path_features(spark, model):
    rng = random.Random(1)
    verdicts_df = filter_urls(
        create_df(
            spark, [generate_labelled_url(rng) for _ in range(500)], LABELLED_SCHEMA
        ),
        model,
    )
    assert verdicts_df.filter("(verdict = 'block') <> blocked").count() <= 5


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    expected = [
        (
            "https://A.Example.ORG/es/1?x=/#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://big-casino.com/fr/", "big-casino.com", "/fr/", "com/fr/", "allow"),
        ("x://com/de/a://b\nc", "com", "/de/a://b\nc", "com/de/", "block"),
        (
            "http://big-casino.example/news/1",
            "big-casino.example",
            "/news/1",
            None,
            "block",
        ),
        ("http://É-library.org?a/b", "É-library.org", "", None, "allow"),
        ("http://library.org:80/", "library.org:80", "/", None, "allow"),
    ]
    pages_df = create_df(spark, [row[:1] for row in expected], "url string")
    assert_rows(
        filter_urls(pages_df, model, URL_RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )


def test_handles_edge_case_urls_rule_ties_and_untrained_model(spark):
    untrained_model = fit_url_model(create_df(spark, [], LABELLED_SCHEMA))
    urls = [None, None, "", "example.org/", "http://a.b/c" + "x" * 10**6]
    pages_df = create_df(
        spark, [(url, 1, 1) for url in urls], "url string, host int, verdict int"
    )
    verdicts_df = filter_urls(
        pages_df,
        untrained_model,
        [UrlRule("block", "b", "/cx"), UrlRule("allow", "a.b")],
    )
    assert_rows(
        verdicts_df.select("host", "rule", "verdict"),
        [("", None, "allow")] * 4 + [("a.b", "b/cx", "block")],
    )
    assert filter_urls(pages_df.limit(0), untrained_model).count() == 0


def reference_score(url, model):
    features = brute.url_features(*brute.split_url(url))
    return 1 / (
        1
        + math.exp(
            -model.bias
            - sum(model.weights[feature] * value for feature, value in features.items())
        )
    )


def test_reference_gradient_is_near_zero_at_fitted_weights(model):
    rng, gradient = random.Random(0), Counter()
    for url, blocked in {generate_labelled_url(rng) for _ in range(300)}:
        error = reference_score(url, model) - blocked
        gradient.update(
            {
                key: error * value
                for key, value in brute.url_features(*brute.split_url(url)).items()
            }
        )
    assert set(model.weights.nonzero()[0]) == set(gradient)
    assert (
        max(
            abs(value + 0.03 * model.weights[feature])
            for feature, value in gradient.items()
        )
        < 0.005
    )


def test_url_verdicts_match_reference_on_generated_and_edge_case_urls(
    spark, data_dir, tmp_path, model
):
    rng = random.Random(0)
    labelled_df = create_df(
        spark, [generate_labelled_url(rng) for _ in range(300)], LABELLED_SCHEMA
    )
    urls = [row.url for row in read_table(spark, data_dir, "pages").collect()]
    urls += [
        None,
        None,
        "",
        "://",
        "a:/b",
        "x://É.Com#/de/",
        "http://字-casino.net/😀?a://b",
        "//://org/",
        "x:///de/",
    ]
    create_df(spark, list(enumerate(urls)), "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    results = sorted(url_verdicts(spark, str(tmp_path), labelled_df).collect())
    for url, (_, *row) in zip(urls, results, strict=True):
        (host, path), score = brute.split_url(url), reference_score(url, model)
        matches = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
        verdict = rule.verdict if rule else ["allow", "block"][score > 0.5]
        assert row == [
            host,
            path,
            rule and rule.host + rule.path,
            verdict,
            pytest.approx(score),
        ]
    assert len({(row.rule is None, row.verdict) for row in results}) == 4


def test_random_host_labels_do_not_generalize_to_unseen_hosts(spark):
    rng = random.Random(2)
    host_labels = {
        "".join(rng.choices("bdfgklmnrstaeiou", k=9)): rng.random() < 0.5
        for _ in range(400)
    }
    random_rows = [
        (f"http://{host}/{page}", blocked)
        for host, blocked in host_labels.items()
        for page in range(5)
    ]
    assert (
        evaluate_on_unseen_hosts(create_df(spark, random_rows, LABELLED_SCHEMA))
        .first()
        .accuracy
        < 0.7
    )
    metrics = evaluate_on_unseen_hosts(
        create_df(
            spark, [generate_labelled_url(rng) for _ in range(600)], LABELLED_SCHEMA
        )
    ).first()
    assert (
        80 < metrics.n_hosts < 160
        and min(metrics.accuracy, metrics.precision, metrics.recall) > 0.97
    )
