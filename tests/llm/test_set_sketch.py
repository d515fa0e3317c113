"""Tests for lossless set sketch merging and similarity estimation accuracy."""

import numpy as np
import pytest

from covermill.llm import set_sketch
from covermill.llm.ragged import lengths_to_bounds


def build_sketches(*sets):
    return set_sketch.sketch_sets(
        np.concatenate(sets), lengths_to_bounds([len(elements) for elements in sets])
    )


def random_elements(count, seed=0):
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


@pytest.mark.parametrize("size", [2, 30, 5_000])
def test_merged_sketches_equal_sketch_of_union(size):
    elements = random_elements(size)
    first, second, union, empty = build_sketches(
        elements[:1], elements[1:], elements[::-1], elements[:0]
    )
    assert np.array_equal(set_sketch.merge_sketches(first, second), union)
    assert union.all() and not empty.any()


@pytest.mark.parametrize(
    ("only_first", "common", "only_second"),
    [(0, 17, 3), (50, 900, 50), (400, 300, 100), (9, 0, 9)],
)
def test_estimates_approximate_true_jaccard_similarity(only_first, common, only_second):
    estimates = []
    union_size = only_first + common + only_second
    for seed in range(40):
        union = random_elements(union_size, seed)
        first = union[: only_first + common]
        second = union[only_first:]
        sketches = build_sketches(first, second)
        sizes = np.array([len(second)])
        estimates.extend(
            set_sketch.estimate_similarity(sketches[0], len(first), sketches[1:], sizes)
        )
    assert np.mean(estimates) == pytest.approx(common / union_size, abs=0.02)
    assert np.std(estimates) < 0.04


@pytest.mark.parametrize(("common", "expected"), [(340, True), (185, False)])
def test_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs(common, expected):
    for seed in range(300):
        union = random_elements(740 - common, seed)
        sketches = build_sketches(union[:370], union[-370:])
        [is_candidate] = set_sketch.may_be_similar(
            sketches[0], 370, sketches[1:], np.array([370]), 0.85
        )
        assert is_candidate == expected


def test_lower_thresholds_use_fewer_registers_per_band():
    widths = [
        set_sketch.registers_per_band(threshold, 5e-6)
        for threshold in (0.5, 0.8, 0.85, 1)
    ]
    assert widths == [2, 6, 7, 256]
