"""URL filtering: allow or block pages with a few explicit rules, falling back to a trained classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from nearkin.functions.hashes import hashed_fraction
from nearkin.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    to_ragged_bytes,
    sizes_to_row_indices,
)
from nearkin.llm.batches import with_batch_columns
from nearkin.llm.fitting import bounded_sample, fit_logistic, sigmoid

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)
HASH_BITS = 18
MAX_EXAMPLES = 50_000
URL_LABELS_SCHEMA = "url string, blocked boolean"


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression on hashed character n-grams. Its size is fixed by ``HASH_BITS``."""

    weights: np.ndarray
    bias: float

    def score(self, addresses: pa.Array) -> np.ndarray:
        """Return the probability that each address (host followed by path) should be blocked."""
        rows, features, values = _hashed_ngrams(addresses)
        return sigmoid(
            np.bincount(rows, self.weights[features] * values, len(addresses))
            + self.bias
        )


def parse_host_and_path(url: Column | str = "url") -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` after the first ``://``. Both are empty without one."""
    host, path = (
        coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def fit_url_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, penalty: float = 0.03
) -> UrlModel:
    """Fit a model on at most ``max_examples`` distinct rows of ``url`` and ``blocked``, sampled by hash.

    Rows with a null in either column are skipped. With no training rows, every score is 0.5, which allows the URL.
    """
    address = concat(*parse_host_and_path().values()).alias("address")
    valid_labels = labelled.dropna(subset=["url", "blocked"]).select(
        address, col("blocked").cast("double")
    )
    examples = bounded_sample(valid_labels, max_examples).toArrow()
    features = _hashed_ngrams(examples["address"].combine_chunks())
    return UrlModel(
        *fit_logistic(features, examples["blocked"].to_numpy(), 1 << HASH_BITS, penalty)
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page by its ``url``. Requires no shuffle. Adds:

    * ``host`` and ``path``, which are empty for a null URL or one without ``://``.
    * ``rule``: host and path of the longest matching rule (the first listed on a tie), or null.
    * ``block_score``: the predicted probability that the page should be blocked.
    * ``verdict``: the matching rule's verdict if any, else ``block`` above ``threshold`` and ``allow`` otherwise.

    An empty host and path have no n-grams, so the score depends only on the bias. All input rows and columns are
    preserved. Rules are inlined in the query plan, so keep them few and train the model on long lists instead.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    scored = with_batch_columns(
        pages.withColumns(parse_host_and_path()),
        lambda addresses: {"block_score": model.score(addresses)},
        "block_score double",
        text=concat(host, path),
        batch_bytes=1 << 18,
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return scored.withColumns(
        {"rule": longest_match[0], "verdict": coalesce(longest_match[1], model_verdict)}
    )


def evaluate_on_unseen_hosts(
    labelled: DataFrame, holdout_fraction: float = 0.2
) -> DataFrame:
    """Hold out a fraction of the hosts, train on the rest, and return one row of holdout metrics.

    Splitting by URL would overrate a model that only memorizes hosts. The columns are ``n_hosts``, ``n_urls``,
    ``accuracy``, and the ``precision`` and ``recall`` of blocking. A metric with no rows to evaluate is null.
    """
    valid_labels = labelled.dropna(subset=["url", "blocked"])
    is_holdout = hashed_fraction(parse_host_and_path()["host"]) < holdout_fraction
    predictions = filter_urls(
        valid_labels.filter(is_holdout), fit_url_model(valid_labels.filter(~is_holdout))
    )
    return predictions.selectExpr(
        "host", "boolean(blocked) AS wanted", "verdict = 'block' AS blocks"
    ).selectExpr(
        "count(DISTINCT host) AS n_hosts",
        "count(*) AS n_urls",
        "avg(int(wanted = blocks)) AS accuracy",
        "avg(int(wanted)) FILTER (WHERE blocks) AS precision",
        "avg(int(blocks)) FILTER (WHERE wanted) AS recall",
    )


def _hashed_ngrams(addresses: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (rows, features, values) for the UTF-8 byte n-grams of hosts and paths, with boundary markers.

    Host and path are hashed and normalized separately, so that a long path cannot outweigh its host.
    """
    parts = pc.extract_regex(
        addresses.cast(pa.binary()), "(?s)(?P<host>[^/]*)(?P<path>.*)"
    )
    entries = []
    for seed, part in enumerate(parts.flatten(), 1):
        data, offsets = to_ragged_bytes(
            pc.binary_join_element_wise(b"^", part, b"$", b"")
        )
        rows = sizes_to_row_indices(np.diff(offsets))
        scales = (np.diff(offsets) * len(NGRAM_LENGTHS)) ** -0.5
        bytes_left = offsets[rows + 1] - np.arange(len(data))
        hashes = np.full(len(data), seed, np.uint64)
        for n in range(1, max(NGRAM_LENGTHS) + 1):
            hashes = hashes * GOLDEN_GAMMA + np.roll(data, 1 - n)
            if n in NGRAM_LENGTHS:
                features = mix64(hashes[bytes_left >= n]) >> np.uint64(64 - HASH_BITS)
                entries.append(
                    (
                        rows[bytes_left >= n],
                        features.astype(np.int64),
                        scales[rows[bytes_left >= n]],
                    )
                )
    return tuple(np.concatenate(column) for column in zip(*entries, strict=True))
