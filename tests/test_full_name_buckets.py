"""Tests that large name buckets are split locally within a task. All names are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from nearkin.operators.joins import edits
from nearkin.plans import buckets
from nearkin.plans.buckets import BucketLimits
from tests.helpers import assert_rows
from tests.test_similarity_joins import reference_name_pairs, create_name_df

ALPHABET = "abcxyz019ёж猫狗山水花鸟🙂🙃"


def apply_random_edits(rng, name):
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", rng.choice(ALPHABET)])
            + name[position + rng.randrange(2) :]
        )
    return name


def test_large_bucket_of_dissimilar_names_is_shuffled_once(spark, monkeypatch):
    rng = random.Random(3)
    names = [
        "店铺号" + "".join(chr(0x4E00 + rng.randrange(3_000)) for _ in range(6))
        for _ in range(700)
    ]
    pairs = [(name, name[:4] + name[5:]) for name in names[:50]]
    names_df = create_name_df(spark, names + [shorter for _, shorter in pairs])
    monkeypatch.setattr(
        buckets,
        "_set_apart",
        lambda *_: pytest.fail("the bucket was stored and filed again"),
    )
    matches_df = edits.edit_distance_join(
        names_df,
        names_df,
        max_distance=2,
        limits=BucketLimits(100, 100, 0, 1, packed_rows=100),
    )
    expected = [
        (*ordered_pair, 1) for pair in pairs for ordered_pair in (pair, pair[::-1])
    ]
    assert_rows(
        matches_df.filter("name_1 <> name_2").select("name_1", "name_2", "distance"),
        expected,
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
@pytest.mark.parametrize(("head", "tail"), [("", ""), ("官方店", ""), ("a", "@mail")])
def test_in_task_splitting_prunes_candidates_without_losing_matches(
    monkeypatch, max_distance, head, tail
):
    monkeypatch.setattr(edits, "PAIRS_PER_SPLIT", 0)
    monkeypatch.setattr(edits, "PAIRS_PER_ROW", 0)
    monkeypatch.setattr(edits, "NAMES_AT_ONCE", 7)
    rng = random.Random(max_distance)
    build_names = sorted(
        {head + "".join(rng.choices(ALPHABET, k=8)) + tail for _ in range(40)}
    )
    probe_names = sorted(
        {apply_random_edits(rng, name) for name in build_names * 3} | {""}
    )
    names = probe_names + build_names
    indices = np.arange(len(names))
    keys = np.zeros(len(names), np.int64)
    is_probe = indices < len(probe_names)
    unpruned_ranges = edits._find_candidate_ranges(
        indices[is_probe], keys[is_probe], indices[~is_probe], keys[~is_probe]
    )
    candidate_pairs = {
        (names[probe_index], names[build_index])
        for ranges in edits._thinned(
            unpruned_ranges, edits._encode_names(pa.array(names)), max_distance
        )
        for probe_index, low, high in zip(
            ranges.seekers, ranges.lows, ranges.highs, strict=True
        )
        for build_index in ranges.filed[low:high]
    }
    assert (
        candidate_pairs
        >= {
            tuple(pair[:2])
            for pair in reference_name_pairs(probe_names, build_names, max_distance)
        }
        != set()
    )
    assert len(candidate_pairs) < len(probe_names) * len(build_names) / 4
